"""The payment report adds up to the rules that fire, and rule texts can call the caller's functions."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from eventide.plans.payments import apply_rules, payment_rule_report
from tests.conftest import data_root


def test_sums_of_fired_rules(spark):
    folder = f"{data_root()}/odd"
    stored = {r["payment_id"]: r for r in spark.read.parquet(f"{folder}/payments.parquet").collect()}
    want = defaultdict(lambda: [0, None])
    for r in apply_rules(spark, folder).where("fired").collect():
        p = stored[r["payment_id"]]
        group = want[p["merchant_id"], r["rule_id"], p["currency"] and p["currency"].strip(" ").upper()]
        group[0] += 1
        if p["price"] is not None:
            group[1] = (group[1] or 0) + p["price"]
    got = payment_rule_report(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r["merchant_id"], r["rule_id"], r["currency"]): [r["payments"], r["amount"]] for r in got} == dict(want)


def test_functions_of_the_caller_see_nulls(spark):
    folder = tempfile.mkdtemp()
    spark.sql("SELECT 1L payment_id, 7L merchant_id, 5.00BD price, 0.1BD discount, 1BD spend_limit, CAST(NULL AS STRING) currency, now() created_at "
              "UNION ALL SELECT 2L, 7L, NULL, 0.1BD, 1BD, ' eur ', now()").selectExpr(
        "payment_id", "merchant_id", "CAST(price AS DECIMAL(18,2)) price", "CAST(discount AS DECIMAL(9,4)) discount",
        "CAST(spend_limit AS DECIMAL(18,2)) spend_limit", "currency", "created_at").write.parquet(f"{folder}/payments.parquet")
    spark.createDataFrame([("unpriced", "lacks(price)", "warn", True)], "rule_id STRING, expr STRING, severity STRING, enabled BOOLEAN").write.parquet(f"{folder}/rule_exprs.parquet")

    @F.pandas_udf("boolean")
    def lacks(values: pd.Series) -> pd.Series:
        return values.isna()

    got = payment_rule_report(spark, folder, {"lacks": lacks}).collect()
    assert [tuple(r) for r in got] == [(7, "unpriced", "EUR", "warn", 1, None)]
