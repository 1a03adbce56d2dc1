"""Small edge-case tables. All rows are synthetic test data, and many are deliberately malformed."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

LARGE_INT = 2**62
DAY = date(2024, 1, 31)
NEXT_DAY = date(2024, 2, 1)
# This timestamp falls in a DST gap, so it doesn't exist in the test session's time zone.
BASE_TIME = datetime(2024, 3, 10, 2, 30)
HEADER = "order_id,customer_id,order_date,amount,status"


def make_timestamp(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_order(order_id, customer_id=1, day=DAY, amount="5.00", status="NEW") -> tuple:
    return order_id, customer_id, day, amount and Decimal(amount), status


def make_null_order(order_id) -> tuple:
    return order_id, None, None, None, None


CUSTOMER_ORDERS = [
    make_order(-LARGE_INT, -LARGE_INT),
    make_order(-1, amount="-0.01"),
    make_null_order(0),
    make_order(1, status=""),
    make_order(2, status="NULL"),
    make_order(3, status="new ", amount="1000.01"),
    make_order(4, status="é"),
    make_order(5, day=NEXT_DAY, amount="7.55"),
    make_order(9, 2, amount="99999999.99"),
    make_order(10, 2, date(1970, 1, 1), status="\U0001f600" * 20),
    make_order(999, 3, date(2099, 12, 31), status='a,"b"' * 5),
    make_order(1000, None, None),
    make_order(2000, 4, date(2023, 5, 5), "1.00"),
    make_order(2001, 4, date(2023, 5, 5), "2.00"),
    make_order(3000, 5, date(2023, 6, 6)),
    make_order(2**31, 2**31),
    make_order(LARGE_INT, LARGE_INT),
]

WAREHOUSE_ORDERS = [
    (*make_order(-1, amount="0.00"), "1"),
    (*make_null_order(0), "1"),
    (*make_null_order(0), "1"),
    (*make_order(1, status=None), "1"),
    (*make_order(2, status="NULL"), "1"),
    (*make_order(2, status="null"), "10"),
    (*make_order(3, status="new", amount="1000.01"), "9"),
    (*make_order(4, status="é"), "9"),
    (*make_order(4, status="～"), "9"),
    (*make_order(4, status="\U0001f600"), "9"),
    (*make_order(4, None), "9"),
    (*make_order(5, amount="7.00"), "10"),
    (*make_order(5, day=NEXT_DAY, amount="7.55"), "01"),
    (*make_order(7, 77, date(2022, 2, 2)), "a/b=c"),
    (*make_order(1000), "a/b=c"),
    (*make_order(1000, None, None), ""),
    (*make_order(2000, 4, date(2023, 5, 5), "2.00"), "1"),
    (*make_order(2001, 4, date(2023, 5, 5), "1.00"), "1"),
    (*make_order(3000, 5, date(2023, 6, 6)), "1"),
]

ORDER_UPDATES = [
    (-5, 1, make_timestamp(0), *make_order(1, status="")),
    (2, 1, make_timestamp(1799.999999), *make_order(1, status=None)),
    (2, 1, make_timestamp(1799.999999), *make_order(1, status=None)),
    (3, 2, make_timestamp(1800), *make_null_order(0)),
    (4, 2, None, *make_null_order(6)),
    (5, 1, make_timestamp(-86400), *make_null_order(6)),
    (6, 3, make_timestamp(0), *make_order(None)),
    (7, 3, None, *make_order(None)),
    (8, 2, make_timestamp(5), *make_null_order(9)),
    (LARGE_INT, 4, make_timestamp(-5), *make_order(LARGE_INT + 1, status=" x ")),
]

ORDER_CHANGES = [
    (1, "delete", make_timestamp(0), *make_null_order(1)),
    (2, "insert", None, *make_order(1, status="back")),
    (3, " DELETE ", make_timestamp(0), *make_order(2)),
    (3, " DELETE ", make_timestamp(0), *make_order(2)),
    (4, "delete", make_timestamp(0), *make_null_order(77)),
    (5, "merge", make_timestamp(0), *make_null_order(3)),
    (6, None, make_timestamp(0), *make_null_order(4)),
    (7, "update", make_timestamp(0), *make_order(None)),
    (8, "update", make_timestamp(0), *make_null_order(78)),
]

EVOLVED_ORDERS = [
    (1, 2, make_timestamp(0.000001), Decimal("1234567890.0001"), "EUR", "s" * 30),
    (2, None, None, None, None, None),
]

CSV_FILES = {
    -1: [HEADER, "1,1,2024-01-01,1,first", "1,1,2024-01-01,2.675,second"],
    2: [
        "",
        "",
        '"status",amount,order_id,customer_id',
        '"a,""b""", -0.005 ,+20,007,surplus',
        "",
        ",5, 21 ,1",
    ],
    3: [HEADER],
    4: [""],
    5: [HEADER.upper(), "1,1,2024-01-01,1,NEW"],
    6: ['order_id,"customer_id', "1,1"],
    7: [HEADER],
    8: [HEADER, "1,1,2024-01-01,2.675,second", "1,1,2024-01-01,1,first"],
    9: [HEADER + ",amount,remark", "1,2,2024-02-29,x,NULL,99999999.994," + "r" * 5000],
    10: [HEADER, "1,3,2024-01-01,3.00", "22,3,2024-01-01,3.00," + "\U0001f600" * 20],
    11: [
        HEADER,
        "30,1,2024-01-01,1,NEW",
        '31,1,2024-01-01,1,"unclosed',
        '31,1,2024-01-01,1,in"side',
        '31,1,2024-01-01,1,"after"math',
        ",1,2024-01-01,1,NEW",
        "9223372036854775808,1,2024-01-01,1,NEW",
        "١,1,2024-01-01,1,NEW",
        "32,1.0,2024-01-01,1,NEW",
        "32,\t1,2024-01-01,1,NEW",
        "32",
        "33,1,2023-02-29,1,NEW",
        "33,1,,1,NEW",
        "33,1,2024-1-1,1,NEW",
        "34,1,2024-01-01,99999999.995,NEW",
        "34,1,2024-01-01,1e3,NEW",
        "34,1,2024-01-01,.5,NEW",
        "35,1,2024-01-01,1," + "s" * 21,
        HEADER,
        " ",
    ],
    12: ["\ufeff" + HEADER, "40,1,2024-01-01,1,NEW"],
    13: ["\ufeff", HEADER, "41,1,2024-01-01,1,NEW"],
}
# File 11 has gaps in its line numbers.
ORDER_CSV_LINES = [
    (file_id, line_number * (3 if file_id == 11 else 1), text)
    for file_id, lines in CSV_FILES.items()
    for line_number, text in enumerate(lines, start=1)
]

MEMOS = [
    "",
    " ",
    "NULL",
    "\\N",
    '"',
    '""',
    "\\",
    'a\\"b',
    "a,b",
    "\ttab\t",
    "a\nb",
    "a\r\nb\r",
    "#x",
    "\ufeff",
]
PAYMENT_NOTES = [
    (None,) * 9,
    (None,) * 9,
    (
        "",
        make_timestamp(0.000001),
        Decimal("99999999999999.9999"),
        float("nan"),
        True,
        None,
        [],
        (None, None),
        b"",
    ),
    (
        "#1",
        datetime(1969, 12, 31),
        Decimal("-0.0001"),
        float("-inf"),
        False,
        "é",
        [None, ""],
        ("", "x"),
        b"\0\xff",
    ),
    *[
        ("ref", BASE_TIME, Decimal(0), 0.1 + 0.2, None, memo, ["b", "a"], None, None)
        for memo in [*MEMOS, "x" * 70_000]
    ],
]

SOURCE_TABLES = [
    (-1, "shop", "a", "W.A", None),
    (1, "shop", "b", "w.a", LARGE_INT),
    (2, "Shop", "c", "w.a ", 0),
    (3, "shop ", "d", None, 5),
    (4, "", "e", None, 5),
    (5, "", "f", "Ä", 5),
    (6, "", "g", "ä", None),
    *[
        (table_id, "chain", f"t{table_id}", f"t{table_id}", 1)
        for table_id in range(10, 40)
    ],
]

TABLE_LINKS = [
    *[
        (1, 1),
        (1, 2),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, -1),
        (4, 99),
        (5, 99),
        (99, 6),
        (10, 3),
        (39, -1),
        (20, 25),
    ],
    *[(table_id + 1, table_id) for table_id in range(10, 39)],
]

SNAPSHOTS = {
    (1, "source", 0): [
        ("id", "int"),
        ("a.b", None),
        ("gone", "date"),
        ("Case", "string"),
    ],
    (1, "source", 1): [("a.b", None), ("id", "bigint"), ("case", "string"), ("", None)],
    (1, "source", 2): [
        ("span", "interval day"),
        ("id", "bigint"),
        ("a.b", "int"),
        ("gone", "date"),
        ("", None),
    ],
    (1, "target", 0): [("gone", "date")],
    (1, "target", 9): [
        ("id", "int"),
        ("A.B", "int"),
        ("span", "interval day"),
        ("", None),
    ],
    (2, "Source", 0): [("id", "int")],
    (3, "target", 0): [("id", "int")],
    (5, "source", 0): [("id", "int")],
    (5, "source", 0.000001): [("id", "INT")],
}
SCHEMA_SNAPSHOTS = [
    (table_id, side, make_timestamp(seconds), ordinal, *column)
    for (table_id, side, seconds), columns in SNAPSHOTS.items()
    for ordinal, column in enumerate(columns, start=1)
]


def report(
    report_id,
    table_id,
    start,
    duration,
    source_count,
    target_count,
    checks=(),
    dry=False,
    settings=(8, 5000),
) -> tuple:
    rows_written = None if report_id == 4 else target_count
    run_id = f"{make_timestamp(start):%Y%m%d%H%M%S}"
    timestamps = (make_timestamp(start), make_timestamp(start + duration))
    return (
        report_id,
        run_id,
        table_id,
        *timestamps,
        dry,
        *settings,
        source_count,
        target_count,
        rows_written,
        list(checks),
    )


RUN_HISTORY = [
    report(
        1,
        1,
        0,
        10,
        10,
        10,
        [("a", 1, True), ("a.b", None, None), (None, 9, True), None],
    ),
    report(2, 1, 0, 0.000001, 10, 9, [("a", 2, True), ("a", 0, True)]),
    report(2, 1, 0, 0.000001, 10, 9, [("a", 2, True), ("a", 0, True)]),
    report(3, 1, 10, 10, 10, 10, [("a", 4, False), ("A", 9, True)]),
    report(4, 1, 15, 100, 0, 0, [("a", None, True)]),
    report(5, 1, 16, -3, 10, 11, settings=(None, None)),
    report(6, 1, 17, 0, 5, 0, [("a", 5, True)], dry=True),
    report(7, 1, 18, 1, 21, 21),
    report(8, 1, 86400, 1, 4, 3, settings=(1, 500)),
    report(9, 2, 0, 1, LARGE_INT, 0, [("a", 0, True)], dry=True),
    report(10, 2, 1, 1, LARGE_INT, 0, [("a", LARGE_INT // 10 + 1, True)], dry=True),
    report(11, 30, 0, 1, 2, 1),
    report(12, 99, 0, 1, 2, 1),
    *[report(20 + i, 5, i, 1, i // 6, i // 6) for i in range(7)],
]


def make_report_json(**overrides) -> str:
    counts = {"source_count": 5, "target_count": 3, "diff": 2}
    valid_report = {
        "run_id": "1",
        "nulls": {"a": 1},
        "schema_match": {"a": True},
        "counts": counts,
    }
    return json.dumps(valid_report | overrides, indent=2)


COUNTS_CSV = "metric,value\nsource_count,5\ntarget_count,3\ndiff,2\n"
REPORT_PAIRS = {
    "sound": (make_report_json(), COUNTS_CSV),
    "": (
        make_report_json(extra=[{}]).replace("\n", "\r\n"),
        "\r\n" + COUNTS_CSV.replace("\n", "\r\n\r\n").rstrip(),
    ),
    "names": (
        make_report_json(nulls={"a.b": None, "A": LARGE_INT, 'ä"': 0, "": 1}),
        COUNTS_CSV.replace("5", "6"),
    ),
    "no_columns": (make_report_json(nulls={}), None),
    "lonely": (None, ""),
    "empty": ("", ""),
    "cut": (make_report_json()[:-2], COUNTS_CSV),
    "twice": (make_report_json() + make_report_json(), COUNTS_CSV),
    "listed": (f"[{make_report_json()}]", COUNTS_CSV),
    "number_id": (make_report_json(run_id=1), COUNTS_CSV[:-8]),
    "text_count": (make_report_json(nulls={"a": "1"}), COUNTS_CSV + "more,1"),
    "float_count": (
        make_report_json(counts={"source_count": 5.0, "target_count": 3, "diff": 2}),
        COUNTS_CSV,
    ),
    "null_match": (
        make_report_json(schema_match={"a": None}),
        COUNTS_CSV.replace(",2", ", 2"),
    ),
    "wrong": (
        make_report_json(counts={"source_count": 5, "target_count": 3, "diff": -2}),
        COUNTS_CSV.replace(",2", ",-2"),
    ),
}
REPORT_FILES = [
    (2, "notes.json", make_report_json()),
    (2, "validation_counts_sound.csv", COUNTS_CSV),
    *[
        (1, name, body)
        for stem, bodies in REPORT_PAIRS.items()
        for name, body in zip(
            (f"validation_report_{stem}.json", f"validation_counts_{stem}.csv"), bodies
        )
        if body is not None
    ],
]


def make_log_entry(seconds: float, message: str, level: str = "INFO") -> str:
    return (
        f"{make_timestamp(seconds):%Y-%m-%d %H:%M:%S,%f}"[:-3]
        + f" | {level} | job | {message}"
    )


LOGS = {
    1: [
        "StrayError: before any entry",
        make_log_entry(0, "no stage yet", "ERROR"),
        make_log_entry(1, "Reading source: db.a | b"),
        make_log_entry(121, "Rows written: 007"),
        make_log_entry(241.001, "Rows written: " + "9" * 19),
        make_log_entry(200, "Validating"),
        make_log_entry(201, "slow: very", "WARNING"),
        "IgnoredError: under a warning",
        make_log_entry(202, " padded | message ", "ERROR"),
        "FirstError: a",
        "",
        "LastError: b",
        " IndentedError: c",
        "2024-02-30 00:00:00,000 | INFO | job | impossible day",
        "2024-03-10 24:00:00,000 | INFO | job | impossible hour",
        "2024-03-10 02:30:00,000 | INFO | torn",
        make_log_entry(900, "Reading source: db.a | b"),
        make_log_entry(901, "Reading source: db.a | b"),
        "",
        make_log_entry(902, "Run finished"),
        make_log_entry(9000, "Reading source: "),
        make_log_entry(9001, "run finished"),
        make_log_entry(9002, ""),
    ],
    2: ["only", "noise"],
    3: [
        make_log_entry(0, "Run finished"),
        make_log_entry(1, "Reading source"),
        make_log_entry(2, "Reading source: ä"),
        make_log_entry(3, ": x"),
    ],
}
# Line numbers have gaps, and every third line is duplicated.
APP_LOG_LINES = [
    (worker_id, 100 * i - 150, text)
    for worker_id, lines in LOGS.items()
    for i, text in enumerate(lines)
    for _ in range(1 if i % 3 else 2)
]

ROWS_BY_TABLE = {
    "customer_orders": CUSTOMER_ORDERS,
    "warehouse_orders": WAREHOUSE_ORDERS,
    "order_updates": ORDER_UPDATES,
    "order_changes": ORDER_CHANGES,
    "evolved_orders": EVOLVED_ORDERS,
    "order_csv_lines": ORDER_CSV_LINES,
    "payment_notes": PAYMENT_NOTES,
    "source_tables": SOURCE_TABLES,
    "table_links": TABLE_LINKS,
    "schema_snapshots": SCHEMA_SNAPSHOTS,
    "run_history": RUN_HISTORY,
    "report_files": REPORT_FILES,
    "app_log_lines": APP_LOG_LINES,
}
