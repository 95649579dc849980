"""Small synthetic test tables with nulls, duplicates, ties and adversarial strings."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import add_rows

LARGE_INT = 2**40
NAN, INF = float("nan"), float("inf")

AMOUNTS = [
    "3",
    "3.00",
    " 3 ",
    "1",
    "1",
    "2.5",
    "11",
    "13",
    "13.0001",
    "-1",
    "0",
    "-0",
    "50",
    "51",
]
AMOUNTS += ["99.9999", "100", "1000", "1000.0001", "007", "250000"]
INVALID_AMOUNTS = [
    None,
    "(null)",
    "(null)",
    "(NULL)",
    "",
    "$3",
    "2,79",
    "1e2",
    "+3",
    "3.",
    ".5",
    "3\n",
]
INVALID_AMOUNTS += ["\t3", "1.00001", "1" * 15, "٣", "NaN"]
ID_TEXTS = ["1", "1", "2", "3", "-4", "10", "01", " 1", "", "(null)", "99", None]
TIMES = [
    "2024-03-10 09:30:00",
    "2023-01-01 06:59:59.999999",
    "2024-07-01 00:00:00",
    None,
    "",
]
TIMES += [
    "2024-06-30 23:59:59.5",
    "2023-02-29 10:00:00",
    "2024-02-29 24:00:00",
    "2024-01-01",
]
TIMES += ["2024-01-01T10:00:00", "2024-01-01 10:00:60", "2024-01-01 10:00:00.1234567"]
TIMES += ["0000-01-01 10:00:00", "1582-10-10 12:00:00", "2024-01-01 10:00:00\n"]
DATES = [
    "1980-02-29",
    "1981-02-29",
    "2031-01-01",
    "0001-01-01",
    "0000-01-01",
    "1990-1-1",
    None,
]

FILE_NAMES = [
    "visits.csv",
    "Visits .csv",
    "_vis_its.json.csv",
    "iidw_receipts.csv",
    ".csv",
]
FILE_NAMES += [
    "IIDW_Receipts.csv",
    "7 iidw_stock.csv",
    "région [1] `x`'%.csv",
    "a.c.csvsv.csv",
]
FILE_NAMES += [
    "claims.json",
    "old/visits.csv",
    "visits.CSV",
    "notes.txt",
    "old/claims.json",
]
ORGANIZATIONS = ["acme", "acme", "acme", "Acme", "../up", "_hidden", "", "a b/c=d%20*"]
HEADERS = [
    "id,customer_id,retailer_id,total_price,created_at",
    'ID,"Total_Price",id,Created_At',
    "Note,Note,note,Notea",
    ',a.b,"c,d", e,`f`,${g}',
    'filename,file_id,organization_code,_corrupt_record,filename_,"x\ny"',
    'Unnamed: 1,,"q""r",keys,_metadata',
    "id",
    '"open,header',
]
FIELDS = [
    "",
    "",
    "1",
    "2",
    "007",
    "-5",
    "1.5e3",
    "TRUE",
    "false",
    "(null)",
    " x ",
    "é😀",
    '""',
]
FIELDS += [
    '"a,b"',
    '"say ""hi"""',
    '"two\nlines"',
    'in"side',
    "back\\",
    "cr\r",
    '"\r\n"',
]
FIELDS += ["y" * 255, "z" * 256, "é" * 255, "w" * 255 + " "]
FIELDS += ["2024-01-01 10:00:00", str(LARGE_INT + 1), "9" * 19]
MALFORMED_FIELDS = ['"open', '"closed" late', '"""']
JSON_LINES = [
    '{"claim_id": "1", "amount": "3.5", "Remark": "ignored", "extra": null}',
    ' {"claim_id":"a","claim_id":"b","amount":"x","amount":null}\t',
    '{"\\u0061mount": "caf\\u00e9 \\ud83d\\ude00 \\"q\\" \\/\\n", "remark": ""}',
    '{\n"remark": "(null)"\r}',
    "{}",
    '{"remark": "%s"}' % ("r" * 256),
    '{"remark": "%s", "other": "%s"}' % ("é" * 255, "o" * 300),
    *[
        '{"amount": 3}',
        '{"amount": ["3"]}',
        '{"a": {"b": "c"}}',
        '{"amount": "3"} x',
        "{}{}",
    ],
    *[
        "{'amount': '3'}",
        '{"amount": "3",}',
        '{"amount": "3',
        '[{"amount": "3"}]',
        "null",
        " ",
        "",
    ],
    *['{"amount": "tab\there"}', '{"amount": "\\x"}', '{"amount": NULL}'],
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return add_rows(
        data_dir,
        **_generate_receipt_tables(rng),
        **_generate_delivery_tables(rng),
        **_generate_model_tables(rng),
    )


def _with_duplicates(rows: list, rng: random.Random) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(all_rows)
    return all_rows


def _generate_receipt_tables(rng: random.Random) -> dict[str, list]:
    choice = rng.choice

    def random_amount() -> str | None:
        return choice(AMOUNTS if rng.random() < 0.7 else INVALID_AMOUNTS)

    receipts = [
        (
            LARGE_INT + n,
            choice([None, 0, 0, *range(-2, 22)]),
            choice(ID_TEXTS),
            random_amount(),
            choice(TIMES),
        )
        for n in range(120)
    ]
    codes = [None, "(null)", "", "001", "001", "001", *map(str, range(25))]
    details = [
        (
            n,
            choice([None, 5, *range(LARGE_INT, LARGE_INT + 100)]),
            choice(codes),
            *rng.choices(ID_TEXTS, k=4),
        )
        for n in range(-20, 500)
    ]
    details += [
        (1000 + n, LARGE_INT + n, f"rare{n}", None, f"lone{n}", None, None)
        for n in range(20)
    ]
    items = [
        (n, random_amount(), random_amount())
        for n in [*range(-5, 520), *range(1000, 1015)]
    ]
    profile_values = ["F", "F", "M", "f", " ", "", None]
    return {
        "receipts": _with_duplicates(receipts, rng),
        "receiptitemdetails": _with_duplicates(details, rng),
        "receiptitems": _with_duplicates(items, rng),
        "customers": [
            (
                n,
                choice(profile_values),
                choice(DATES),
                choice(profile_values),
                choice(profile_values),
            )
            for n in range(-1, 18)
        ],
        "retailers": [
            (1, "grocer"),
            (2, ""),
            (3, None),
            (-4, "grocer"),
            (10, "(null)"),
        ],
        "brands": [(1, ' a, "b"\r\nç\\'), (2, ""), (3, None), (10, '\x00"#')],
        "productcategories": [(1, "Dairy"), (2, "Dairy"), (3, None), (10, "Tea")],
    }


def _generate_csv_lines(rng: random.Random) -> list[str]:
    header = rng.choice(HEADERS)
    n_columns = header.replace("c,d", "").count(",") + 1
    is_well_formed = rng.random() < 0.4
    value_pools = [
        rng.sample(FIELDS, rng.choice([1, 2, 6])) for _ in range(n_columns + 1)
    ]
    lines = [""] * rng.randrange(2) + [header]
    for _ in range(rng.choice([0, 1, 3, 12])):
        fields = [rng.choice(pool) for pool in value_pools]
        if not is_well_formed and rng.random() < 0.15:
            fields[rng.randrange(n_columns)] = rng.choice(MALFORMED_FIELDS)
        lines.append(
            ",".join(
                fields[
                    : (
                        n_columns
                        if is_well_formed
                        else n_columns + rng.choice([-1, 0, 0, 1])
                    )
                ]
            )
        )
    return lines if rng.random() < 0.9 else [""] * rng.randrange(2)


def _generate_delivery_tables(rng: random.Random) -> dict[str, list]:
    files = []
    lines = [(-99, 1, "belongs,to,no,file")]
    last_content = {}
    for file_id in range(-5, 200):
        organization = rng.choice(ORGANIZATIONS)
        name = rng.choice(FILE_NAMES)
        timestamp = datetime(2024, 3, 5, 2, 30, 9, 999999) + timedelta(
            days=file_id // 8
        )
        if rng.random() < 0.15:
            timestamp -= timedelta(days=90)
        owner, created_at = rng.choice([("ann", timestamp), (None, None)])
        files.append((file_id, organization, name, owner, created_at, timestamp))
        content = (
            rng.sample(JSON_LINES, 9)
            if name.endswith(".json")
            else _generate_csv_lines(rng)
        )
        if (previous := last_content.get((organization, name))) and rng.random() < 0.4:
            content = rng.choice([previous, previous, previous[:-2] + previous[:-3:-1]])
        last_content[organization, name] = content
        start, step = rng.choice([(1, 1), (1, 1), (-3, 2), (LARGE_INT, 1000)])
        lines += [(file_id, start + step * i, line) for i, line in enumerate(content)]
    files.append((500, "quiet", "only header.csv", None, None, datetime(2024, 1, 1)))
    files.append((501, "silent", "nothing.csv", None, None, datetime(2024, 1, 1)))
    files.append((502, "acme", "reserved.csv", None, None, datetime(2024, 1, 1)))
    lines += [
        (500, 1, "a,b"),
        (502, 1, "_Load,_FileId,_fileid_,_corrupt"),
        (502, 2, "1,2,3,4"),
    ]
    rng.shuffle(lines)
    return {"drop_files": files, "drop_lines": lines}


def _generate_model_tables(rng: random.Random) -> dict[str, list]:
    eras = ["Late", "Late", "Early", "early", "", "Middle", None]
    specimens = []
    for n in range(-50, 450):
        measurements = (
            [5, 5, 5, 5] if n % 3 == 0 else [rng.randrange(10) for _ in range(4)]
        )
        if rng.random() < 0.06:
            measurements[rng.randrange(4)] = rng.choice([None, 100_000, -3000])
        specimens.append((n, rng.choice(eras), *measurements))
    patients = []
    for n in range(-30, 300):
        readings = [rng.gauss(3**axis, 3) for axis in range(10)]
        readings.append(readings[2] * 4 - readings[0] + rng.gauss(0, 1))
        if rng.random() < 0.3:
            readings[rng.randrange(11)] = rng.choice([None, NAN, INF, -INF])
        patients.append((n, *readings))
    vectors = [[rng.randrange(4) / 4 for _ in range(64)] for _ in range(120)]
    invalid_vectors = [
        None,
        [],
        vectors[0][:63],
        vectors[0] + [1.0],
        [NAN] * 64,
        [None] + vectors[0][1:],
    ]
    embeddings = [
        (n, rng.choice(vectors + invalid_vectors), rng.choice([None, -1, 0, 1, 2]))
        for n in range(-20, 260)
    ]
    rng.shuffle(specimens)
    return {"specimens": specimens, "patients": patients, "embeddings": embeddings}
