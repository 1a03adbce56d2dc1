"""Importing report files and logs. Their broken contents are made up for the tests."""

from __future__ import annotations

from tableferry.plans.imports import import_logs, import_reports
from tableferry.session import create_small_df
from tests.awkward_tables import make_report_json, make_log_entry
from tests.support import to_multiset

FILE_SCHEMA = "worker_id bigint, file_name string, body string"


def report_files(spark, *bodies: str):
    return create_small_df(
        spark,
        [(1, f"validation_report_{i}.json", body) for i, body in enumerate(bodies)],
        FILE_SCHEMA,
    )


def test_reimport_adds_only_new_files(spark, table):
    history = table("history")
    quarantine = table("quarantine")
    assert (
        import_reports(
            report_files(spark, make_report_json(), "{"), history, quarantine
        )
        == 1
    )
    assert (
        import_reports(
            report_files(spark, make_report_json(), "{"), history, quarantine
        )
        == 0
    )
    assert (
        import_reports(
            report_files(spark, make_report_json(), "{", make_report_json()),
            history,
            quarantine,
        )
        == 1
    )
    assert history.read(spark).count() == 2
    assert quarantine.read(spark).collect() == [(1, "validation_report_1.json", "{")]


def test_duplicate_json_keys_use_last_value(spark, table):
    duplicate_keys = ', "run_id": "2", "nulls": {"a": "text", "b": 1, "a": 7}, "schema_match": {"a": true, "a": false}}'
    import_reports(
        report_files(spark, make_report_json()[:-1] + duplicate_keys),
        table("history"),
        table("quarantine"),
    )
    imported_df = (
        table("history")
        .read(spark)
        .select("run_id", "column_name", "null_count", "type_matches")
    )
    assert to_multiset(imported_df) == to_multiset(
        [("2", "a", 7, False), ("2", "b", 1, None)]
    )


def test_file_is_quarantined_when_last_duplicate_key_has_wrong_type(spark, table):
    invalid_fields = [
        '"nulls": 5',
        '"counts": 7',
        '"nulls": "{}"',
        '"schema_match": []',
        '"run_id": {}',
        '"counts": null',
    ]
    valid_body = '{"nulls": 5, "counts": "\\"", ' + make_report_json()[1:]
    files_df = report_files(
        spark,
        valid_body,
        *[f"{make_report_json()[:-1]}, {field}}}" for field in invalid_fields],
    )
    assert import_reports(files_df, table("history"), table("quarantine")) == 1
    assert table("quarantine").read(spark).count() == len(invalid_fields)


def test_orphan_log_lines_are_quarantined(spark, table):
    lines = [
        (1, 1, "stray"),
        (1, 1, "stray"),
        (1, 2, make_log_entry(0, "first")),
        (1, 3, "more"),
        (2, 4, "other worker"),
    ]
    lines_df = create_small_df(
        spark, lines, "worker_id bigint, line_no bigint, line_text string"
    )
    import_logs(lines_df, table("entries"), table("strays"))
    assert table("entries").read(spark).select("message", "detail").collect() == [
        ("first", "more")
    ]
    assert to_multiset(table("strays").read(spark)) == to_multiset(
        [(1, 1, "stray"), (2, 4, "other worker")]
    )
