"""Tests for workbook conversion and the end-to-end load cycle. The corrupt files are synthetic."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests.support import (
    SimulatedCrash,
    add_rows,
    assert_same_rows,
    add_delivery,
    collect_rows,
)
from tests.test_functions import reference_split_csv
from tests.workbooks import (
    WORKBOOK_PARTS,
    build_single_sheet_workbook,
    build_text_cells,
    build_workbook,
)
from tillroll.plans.drops.cycle import client_drop_cycle
from tillroll.plans.drops.workbooks import spreadsheet_to_csv
from tillroll.sources.tables import read_table

# Styles 1, 2 and 4 are date, datetime and time formats; style 3 has date/time codes only inside quotes.
CELL_TEXTS = {
    "<c><v>4.3499999999999996</v></c>": "4.35",
    "<c><v>3.00</v></c>": "3",
    "<c><v>2.5E-7</v></c>": "0.00000025",
    "<c><v>-0</v></c>": "0",
    "<c><v>2E23</v></c>": "2" + "0" * 23,
    '<c s="1"><v>61</v></c>': "1900-03-01",
    '<c s="1"><v>60</v></c>': "60",
    '<c s="1"><v>2958466</v></c>': "2958466",
    '<c s="2"><v>45356.999999</v></c>': "2024-03-06 00:00:00",
    '<c s="3"><v>45356</v></c>': "45356",
    '<c s="4"><v>1.75</v></c>': "18:00:00",
    '<c s="4"><v>-0.5</v></c>': "-0.5",
    '<c t="b"><v>0</v></c>': "FALSE",
    '<c t="e"><f>1/0</f><v>#N/A</v></c>': "#N/A",
    '<c t="str" s="1"><v>61</v></c>': "61",
    '<c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r><rPh><t>guide</t></rPh></is></c>': "ab",
    build_text_cells("_x005F_x0041_ _xFFFF__xD83D__xDE00_"): "_x0041_ \uffff😀",
    build_text_cells(" a_x000A_"): '" a\n"',
}


def add_workbooks(data, contents, first_id=1, day=1):
    rows = [
        (file_id, "acme", name, None, None, datetime(2024, 4, day), content)
        for file_id, (name, content) in enumerate(contents.items(), first_id)
    ]
    return add_rows(data, workbooks=rows)


def test_converts_stored_cell_values_to_text(cluster_like, data):
    workbook_1904 = build_single_sheet_workbook(
        ['<c s="1"><v>1</v></c>'], '<workbookPr date1904="true"/>'
    )
    data_dir = add_workbooks(
        data,
        {"a.xlsx": build_single_sheet_workbook(CELL_TEXTS), "b.xlsx": workbook_1904},
    )
    lines = (
        spreadsheet_to_csv(cluster_like, data_dir)
        .orderBy("file_id", "line_no")
        .collect()
    )
    assert [line.line_text for line in lines] == [*CELL_TEXTS.values(), "1904-01-02"]


def test_reports_status_for_every_workbook(spark, data):
    parts_without_styles = {
        name: xml for name, xml in WORKBOOK_PARTS.items() if name != "styles.xml"
    }
    corrupt_files = {
        "null.xlsx": None,
        "cut.xlsx": build_workbook(WORKBOOK_PARTS)[:-30],
        "checksum.xlsx": build_workbook(WORKBOOK_PARTS).replace(b"45356.5", b"45357.5"),
        "no sheets.xlsx": build_workbook(
            WORKBOOK_PARTS | {"workbook.xml": "<workbook/>"}
        ),
        "no styles.xlsx": build_workbook(parts_without_styles),
        "number.xlsx": build_single_sheet_workbook(
            [build_text_cells("fine"), "<c><v>1,5</v></c>"]
        ),
        "string.xlsx": build_single_sheet_workbook(
            [build_text_cells("fine"), '<c t="s"><v>2</v></c>']
        ),
        "style.xlsx": build_single_sheet_workbook(['<c s="9"/>']),
    }
    valid_files = {
        "blank.xlsx": build_single_sheet_workbook(["", "<c><f>A1</f></c>"]),
        "two.xlsx": build_workbook(WORKBOOK_PARTS),
        "cover.xlsx": build_workbook(
            WORKBOOK_PARTS | {"worksheets/1.xml": "<worksheet/>"}
        ),
        "old/two.xlsx": build_workbook(WORKBOOK_PARTS),
    }
    result_df = spreadsheet_to_csv(
        spark, add_workbooks(data, corrupt_files | valid_files)
    )
    assert_same_rows(
        result_df.groupBy("file_name", "status", "sheet_no", "csv_name").count(),
        [
            *((name, "damaged", None, None, 1) for name in corrupt_files),
            ("blank.xlsx", "empty", 1, None, 1),
            ("two.xlsx", "converted", 1, "two.csv", 3),
            ("two.xlsx", "converted", 2, "two South.csv", 1),
            ("cover.xlsx", "empty", 1, None, 1),
            ("cover.xlsx", "converted", 2, "cover.csv", 1),
            ("old/two.xlsx", "ignored", None, None, 1),
        ],
    )


def get_ordered_inputs(spark, data_dir):
    """Return (file_id, sheet_no, organization, name, lines) for each input, in delivery order."""
    lines, inputs = defaultdict(list), set()
    for file_id, line_no, text in collect_rows(
        read_table(spark, data_dir, "drop_lines")
    ):
        lines[file_id, 0].append((line_no, text))
    for file in read_table(spark, data_dir, "drop_files").collect():
        if file.file_name.endswith(".csv") and "/" not in file.file_name:
            inputs.add(
                (
                    file.modified_at,
                    file.file_id,
                    0,
                    file.organization_code,
                    file.file_name,
                )
            )
    for row in (
        spreadsheet_to_csv(spark, data_dir).where("status = 'converted'").collect()
    ):
        sheet_key = row.file_id, row.sheet_no
        inputs.add((row.modified_at, *sheet_key, row.organization_code, row.csv_name))
        lines[sheet_key].append((row.line_no, row.line_text))
    return [
        (*key[1:], [text for _, text in sorted(lines[key[1:3]])])
        for key in sorted(inputs)
    ]


def reference_sequential_load(inputs):
    previous_lines = {}
    table_columns = {}
    row_counts = Counter()
    notices = []
    for file_id, sheet_no, organization, name, lines in inputs:
        stem = (
            name.replace(".csv", "")
            .replace(".json", "")
            .replace(" ", "")
            .replace("_", "")
        )
        file_class = "warehouse_data" if "iidw_" in name else "adhoc_data"
        table_key = (
            file_class,
            ("ii" if stem[:1] in "0123456789" else "") + stem.lower(),
        )
        header, *records = [reference_split_csv(line) for line in lines if line] or [
            None
        ]
        if previous_lines.get((organization, name)) == lines:
            outcome = "unchanged", 0, 0
        elif not header:
            outcome = "no_columns", 0, len(records)
        else:
            columns = [column.lower() for column in header]
            varchar_columns = (
                table_columns.setdefault(table_key, columns)
                if file_class == "warehouse_data"
                else []
            )
            valid_rows = [
                dict(zip(columns, row))
                for row in records
                if row and len(row) <= len(columns)
            ]
            loaded_count = sum(
                all(len(row.get(column, "")) <= 255 for column in varchar_columns)
                for row in valid_rows
            )
            outcome = "loaded", loaded_count, len(records) - loaded_count
        previous_lines[organization, name] = lines
        row_counts[table_key] += outcome[1]
        notices.append((file_id, sheet_no, organization, name, *table_key, *outcome))
    return [(*notice, row_counts[notice[4:6]]) for notice in notices]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_drop_cycle_matches_sequential_load(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_sequential_load(get_ordered_inputs(spark, data_dir))
    assert_same_rows(client_drop_cycle(spark, data_dir), expected)


def test_drop_cycle_recovers_from_crash_without_duplicate_loads(
    spark, data, warehouse, output, stop_before_publishing
):
    add_delivery(data, 1, "iidw_a.csv", ["v", "1", "x" * 256])
    add_delivery(data, 2, "notes.csv", ["v", "x" * 256])
    data_dir = add_workbooks(
        data,
        {
            "iidw_a.xlsx": build_single_sheet_workbook(
                [build_text_cells("V"), build_text_cells("2")]
            )
        },
    )
    stop_before_publishing("/copies/")
    with pytest.raises(SimulatedCrash):
        client_drop_cycle(spark, data_dir, warehouse)

    unchanged_notes = build_single_sheet_workbook(
        [build_text_cells("v"), build_text_cells("x" * 256)]
    )
    add_workbooks(
        data, {"notes.xlsx": unchanged_notes, "torn.xlsx": b"PK"}, first_id=2, day=2
    )
    for _ in range(2):
        assert_same_rows(
            client_drop_cycle(spark, data_dir, warehouse).drop(
                "organization_code", "file_class"
            ),
            [
                (1, 0, "iidw_a.csv", "iidwa", "loaded", 1, 1, 2),
                (1, 1, "iidw_a.csv", "iidwa", "loaded", 1, 0, 2),
                (2, 0, "notes.csv", "notes", "loaded", 1, 0, 1),
                (2, 1, "notes.csv", "notes", "unchanged", 0, 0, 1),
            ],
        )
    cycle_area = warehouse.area("cycle")
    assert_same_rows(
        cycle_area.area("feeds").table("iidwa").select("v"), [("1",), ("2",)]
    )
    assert [
        cycle_area.area(name).table("notes").count() for name in ("adhoc", "copies")
    ] == [1, 1]
    ddl_paths = sorted(
        str(path.relative_to(output / "cycle")) for path in output.rglob("*.sql")
    )
    assert ddl_paths == [
        "adhoc/ddl_files/notes.sql",
        "copies/ddl_files/notes.sql",
        "feeds/ddl_files/iidwa.sql",
    ]
    assert all(
        list(output.rglob(f"acme/data/{kind}_data/*.gz"))
        for kind in ("adhoc", "warehouse")
    )
    corrupt_df = spark.read.parquet(*map(str, output.rglob("damaged")))
    assert_same_rows(corrupt_df.select("file_name"), [("torn.xlsx",)])
