import itertools
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.awkward import INVALID_AMOUNTS
from tests.support import collect_rows
from tillroll.functions import delimited, names, text, values
from tillroll.operators.frames import local_frame


def evaluate(spark, function, inputs, data_type="string"):
    df = local_frame(spark, enumerate(inputs), f"at int, value {data_type}")
    return [
        result for _, result in sorted(collect_rows(df.select("at", function("value"))))
    ]


def assert_cases(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def reference_split_csv(line):
    fields, pos = [], 0
    while pos <= len(line):
        if line.startswith('"', pos):
            end = pos + 1
            while end < len(line) and (line[end] != '"' or line.startswith('""', end)):
                end += 2 if line[end] == '"' else 1
            if line[end : end + 2] not in ('"', '",'):
                return None
            fields.append(line[pos + 1 : end].replace('""', '"'))
            pos = end + 2
        else:
            fields.append(line[pos:].partition(",")[0])
            pos += len(fields[-1]) + 1
    return fields


def test_to_amount_accepts_only_plain_decimals(spark):
    max_amount = "99999999999999.9999"
    valid_amounts = {raw: Decimal(raw) for raw in (" 3 ", "-0.5", "007", max_amount)}
    assert_cases(
        spark, values.to_amount, valid_amounts | dict.fromkeys(INVALID_AMOUNTS)
    )


def test_date_and_timestamp_parsing_is_strict(cluster_like):
    assert_cases(
        cluster_like,
        values.to_date,
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None},
    )
    timestamps = {"2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500000)}
    assert_cases(
        cluster_like,
        values.to_time,
        timestamps | dict.fromkeys(["2024-03-10 2:30:00", "2024-03-10"]),
    )


def test_split_fields_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a,"\n', repeat=n)
    ]
    assert_cases(
        spark,
        delimited.split_fields,
        {line: reference_split_csv(line) for line in lines},
    )


def test_split_fields_handles_very_long_lines(spark):
    fields = ['say "so" ' * 50_000, *["x,y"] * 20_000]
    line = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
    assert evaluate(spark, delimited.split_fields, [line, line[:-1]]) == [fields, None]


def test_quoted_fields_round_trip(spark):
    fields = ["".join(chars) for chars in itertools.product('a," \r', repeat=3)]

    def round_trip(column):
        return delimited.split_fields(
            F.array_join(F.transform(column, delimited.quote_field), ",")
        )

    assert evaluate(spark, round_trip, [fields], "array<string>") == [fields]


def test_duplicate_column_names_get_letter_suffixes(spark):
    headers = [["Note", "Note", "note"], ["a", "aa", "A", "", "unnamed: 3"]]
    assert evaluate(spark, delimited.unique_names, headers, "array<string>") == [
        ["Note", "Notea", "noteaa"],
        ["a", "aa", "Aaa", "Unnamed: 3", "unnamed: 3a"],
    ]


def test_lower_case_follows_unicode_rules(spark):
    words = ["Plain ID", "Région", "RÉGION", "İ", "ΟΔΟΣ", "ǅ", "Ⅷ", "Straße😀"]
    assert_cases(spark, text.lower_case, {word: word.lower() for word in words})


def test_ctime_text_ignores_session_time_zone(cluster_like):
    timestamps = [
        datetime(2024, 3, 10, 2, 4, 9, 999999),
        datetime(2023, 12, 5, 23, 59, 59),
    ]
    actual = evaluate(
        cluster_like, text.ctime_text, [*timestamps, None], "timestamp_ntz"
    )
    assert actual == [*(timestamp.ctime() for timestamp in timestamps), None]


def test_table_name_normalizes_file_names(spark):
    cases = {
        "Store_ Visits.json.csv": "storevisits",
        "7day.csv": "ii7day",
        "_.csv": "ii",
    }
    assert_cases(
        spark,
        names.table_name,
        cases | {"région (1).csv": "région(1)", "a.js.csvon.csv": "a"},
    )


def test_folder_name_escapes_only_path_unsafe_names(spark):
    safe = ["org1", "acme.inc", "a b", "café", "x" * 240]
    unsafe = {
        "..": "%2E.",
        "": "%",
        "_x": "%5Fx",
        "a/b": "a%2Fb",
        "a%2Fb": "a%252Fb",
        "\n": "%0A",
    }
    assert_cases(spark, names.folder_name, {name: name for name in safe} | unsafe)
    (nested_path,) = evaluate(spark, names.folder_name, ["😀" * 300])
    assert nested_path.replace("%/%", "") == "😀" * 300
    assert max(map(len, nested_path.encode().split(b"/"))) < 255


def test_catalog_name_escapes_special_characters_and_keeps_long_names_distinct(spark):
    assert_cases(
        spark,
        names.catalog_name,
        {"a" * 100: "a" * 100, "région(1)": "r_e9_gion_28_1_29_"},
    )
    long_names = evaluate(spark, names.catalog_name, ["a" * 300, "a" * 301])
    assert [len(name) for name in set(long_names)] == [128, 128]
