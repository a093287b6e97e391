"""Reason text normalisation on awkward made-up strings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnscope.functions import normalize_status, title_case, trim_spaces

CASES = [
    (" price TOO high ", "Price Too High"),
    ("slow-network", "Slow-Network"),
    ("o'brien", "O'Brien"),
    ("réseau trop LENT", "Réseau Trop Lent"),
    ("tarif élevé", "Tarif Élevé"),
    ("\tprice high ", "\tPrice High"),
    ("4g signal", "4g Signal"),
    ("a  b", "A  B"),
    ("ÄRGER über preis", "Ärger Über Preis"),
    ("", ""),
    ("   ", ""),
    ("!!!", "!!!"),
]


@pytest.mark.parametrize("raw,expected", CASES)
def test_title_case_by_runs(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    got = df.select(title_case(trim_spaces(F.col("s")))).collect()[0][0]
    assert got == expected


def test_title_case_keeps_null_and_is_idempotent(spark):
    df = spark.createDataFrame([(None,), ("o'brien-SMITH 2nd",)], "s string")
    once = df.select(title_case(F.col("s")).alias("s"))
    twice = once.select(title_case(F.col("s")).alias("s"))
    assert [r.s for r in once.collect()] == [None, "O'Brien-Smith 2nd"]
    assert once.collect() == twice.collect()


def test_status_matching(spark):
    df = spark.createDataFrame([(" Paid",), ("late ",), ("DEFAULT",), ("partial",), (None,), ("refund",), ("\tPaid",)], "s string")
    got = [r[0] for r in df.select(normalize_status(F.col("s"), ("Paid", "Late", "Partial", "Default"))).collect()]
    assert got == ["Paid", "Late", "Default", "Partial", "Unknown", "Unknown", "Unknown"]
