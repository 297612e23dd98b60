"""Exact discount arithmetic, and bus records with broken bytes; all inputs are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventide.functions.decimal_rules import discount_eligible, register_rule_functions
from eventide.operators.rules import evaluate_rules
from eventide.sources.bus import decode_bus_records
from eventide.streaming.ingest import parse_records

CASES = [
    ("0.1", "1000.00", "100.004", True), ("0.00004", "1000000.00", "1.00", False), ("0.1", "10.00", "1.000", False),
    ("0.123456789012", "1.0001", "0.1234691346909013", True), ("0.5", "9999999999999999.9999", "5000000000000000.00", True),
]


@pytest.mark.parametrize("discount, price, limit, eligible", CASES)
def test_discount_rule_keeps_every_digit(spark, discount, price, limit, eligible):
    assert (Decimal(discount) * Decimal(price) < Decimal(limit)) == eligible
    register_rule_functions(spark)
    row = spark.sql(f"SELECT is_discount({discount}, {price}, {limit})").first()
    column = spark.range(1).select(discount_eligible(*(F.lit(Decimal(x)) for x in (discount, price, limit)))).first()
    assert row[0] == column[0] == eligible


def test_many_rules(spark):
    rules = [{"rule_id": str(i), "expr": f"id = {i}"} for i in range(1203)]
    fired = evaluate_rules(spark.range(1203), rules, ["id"])
    assert fired.where("fired").count() == 1203


def test_broken_bytes_stop_nothing(spark):
    rows = [(b"k", b"ann,1"), (b"\xff", b"\xff\xfe"), (None, b"b\xffb,2"), (None, None), (b"", b"")]
    schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
    records = spark.createDataFrame([("t", 0, i, k, v, None) for i, (k, v) in enumerate(rows)], schema)
    values = {r["offset"]: r["value"] for r in decode_bus_records(records, "t").collect()}
    assert values == {0: "ann,1", 1: "��", 2: "b�b,2", 3: None, 4: ""}
    parsed = {r["offset"]: (r["name"], r["value"], r["malformed"]) for r in parse_records(records, "t").collect()}
    assert parsed == {0: ("ann", 1, False), 1: (None, None, True), 2: ("b�b", 2, False), 3: (None, None, True), 4: (None, None, True)}
