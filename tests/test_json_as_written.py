"""Values of landed JSON keep their type and their digits."""

import json
from datetime import datetime

import pytest

from chanlytics.sources.payloads import flatten_envelope, scan_payloads, unwrap_records
from chanlytics.sources.tables import PAYLOAD_SCHEMA


def read(spark, body):
    df = spark.createDataFrame([(0, "old", 0, 200, body, datetime(2026, 7, 1))], PAYLOAD_SCHEMA)
    items = flatten_envelope(scan_payloads(df))
    return items, unwrap_records(items)


# Made-up values: each is the JSON text of a cell, and the text it must give.
CELLS = [
    ("2.50", "2.50"), ("1e3", "1e3"), ("-0.10", "-0.10"), ("1E-7", "1E-7"), ("1751302800000", "1751302800000"),
    ("10717000.5", "10717000.5"),
    ("0.00025", "0.00025"), ("0.12345678901234567891", "0.12345678901234567891"), ("12.25", "12.25"), ('"2.50"', "2.50"), ('"a, 1e3, [2.50]"', "a, 1e3, [2.50]"), ("[1, 2.50]", "[1,2.50]"),
    ('{"a": 1e3, "b": "[x]"}', '{"a":1e3,"b":"[x]"}'), ('"{\\"a\\": 1}"', '{"a": 1}'), ('"[1]"', "[1]"), ("true", "true"),
    ("null", None), ('"say \\"{no}\\", 5.0, ok"', 'say "{no}", 5.0, ok'), ('"C:\\\\\\\\"', "C:\\\\"), ('""', ""),
]


@pytest.mark.parametrize("together", [False, True])
def test_cells_as_written(spark, together):
    groups = [CELLS] if together else [[cell] for cell in CELLS]
    items = ["{\"record_id\": \"r\", \"fields\": {%s}}" % ", ".join(f'"h{i}": {c[0]}' for i, c in enumerate(group)) for group in groups]
    _, records = read(spark, '{"sources": {"sg": [%s]}}' % ", ".join(items))
    found = {r["item_index"]: r["fields"] for r in records.collect()}
    assert found == {n: {f"h{i}": c[1] for i, c in enumerate(group)} for n, group in enumerate(groups)}


def test_only_objects_are_items(spark):
    inner = json.dumps({"record_id": "no"})
    body = {"sources": {"sg": [inner, {"record_id": "yes", "fields": inner}, [inner]], "vn": json.dumps([{"id": "no"}])}}
    items, records = read(spark, json.dumps(body))
    assert [(r["item_index"], r["region"]) for r in items.collect()] == [(1, "sg")]
    assert json.loads(items.first()["item"]) == body["sources"]["sg"][1]
    assert [(r["record_id"], r["fields"]) for r in records.collect()] == [("yes", {})]
    assert read(spark, json.dumps({"sources": json.dumps([{"id": "no"}])}))[0].count() == 0


def test_ids_that_are_numbers_or_look_nested(spark):
    _, records = read(spark, '{"sources": [{"id": 1.50}, {"record_id": "[7]", "{x}": 1e2}, {"record_id": "", "id": 7}]}')
    assert [(r["record_id"], r["fields"]) for r in records.orderBy("item_index").collect()] == [
        ("1.50", {"id": "1.50"}), ("[7]", {"record_id": "[7]", "{x}": "1e2"}), ("7", {"record_id": "", "id": "7"})
    ]
