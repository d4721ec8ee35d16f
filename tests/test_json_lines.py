"""Tests for loading feeds from JSON Lines files. The malformed lines are synthetic."""

import json

from ledgerloom.plans.loading import load_json_feed
from ledgerloom.sources.table_folder import TableFolder
from tests.support import assert_same_rows, connect, collect_sorted_rows

KEY_FIELDS_JSON = '"feed_pos":1,"ledger_id":2,"expense_id":3'

MALFORMED_LINES = [
    f'{{{KEY_FIELDS_JSON},"description":"cut off"',
    f'{{{KEY_FIELDS_JSON},"category":{{"name":"cut off"}}',
    f'{{{KEY_FIELDS_JSON},"users":[{{"id":"not a number"}}]}}',
    f'{{{KEY_FIELDS_JSON},"group_id":1.5}}',
    f"{{{KEY_FIELDS_JSON}}}{{{KEY_FIELDS_JSON}}}",
    f"{{{KEY_FIELDS_JSON}}}}}",
    f"[{{{KEY_FIELDS_JSON}}}]",
    '{"feed_pos":1,"ledger_id":2}',
    "{'feed_pos':1,'ledger_id':2,'expense_id':3}",
    "null",
    "<p>busy</p>",
]


def test_valid_lines_round_trip_and_malformed_lines_are_quarantined(
    spark, odd_folder, tmp_path
):
    feed_rows = TableFolder(spark, odd_folder)["expense_feed"].toArrow().to_pylist()
    lines = [json.dumps(row, ensure_ascii=False) for row in feed_rows]
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "clean.json").write_text("\r\n".join(lines[:100]), encoding="utf-8")
    mixed_lines = [*lines[100:200], "", *MALFORMED_LINES, *lines[200:]]
    (landing_dir / "mixed.json").write_text("\n".join(mixed_lines), encoding="utf-8")

    tables = load_json_feed(
        spark, str(landing_dir), "expense_feed", str(tmp_path / "feeds")
    )

    assert_same_rows(
        tables["expense_feed"], connect(odd_folder), "SELECT * FROM expense_feed"
    )
    assert collect_sorted_rows(tables["broken_expense_feed"]) == sorted(
        ("mixed.json", line) for line in MALFORMED_LINES
    )
