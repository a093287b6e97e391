"""Reports and audits on a few rows, with the expected rows worked out by hand.

All customers, bills, usage and changes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from churnscope import schemas
from churnscope.operators import billing, changes, metrics, quality, risk, trends

from .test_golden import customer

AS_OF = dt.date(2026, 6, 30)


def day(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return [tuple(r) for r in df.collect()]


def by_key(df):
    return sorted(rows(df), key=lambda r: [(x is None, str(x)) for x in r[:2]])


@pytest.fixture
def bills(spark):
    partial = (2, "A", day("2026-05-01"), D("50.00"), D("20.00"), "partial", day("2026-05-06"))
    return spark.createDataFrame(
        [
            (1, "A", day("2026-04-01"), D("50.00"), D("50.00"), " PAID ", day("2026-04-11")),
            partial,
            partial,  # a repeated delivery counts once
            (3, "A", day("2026-06-01"), D("50.00"), None, "Default", None),
            (4, "B", day("2026-04-15"), D("30.00"), D("35.00"), "late", day("2026-05-15")),
            (5, None, day("2026-04-01"), None, D("5.00"), "refunded", None),
            (6, "B", None, None, None, None, day("2026-01-01")),
        ],
        schemas.BILLING,
    )


@pytest.fixture
def usage(spark):
    repeated = (3, "A", day("2026-03-05"), None, D("5.00"), 2, 0, 0, 1)
    return spark.createDataFrame(
        [
            (1, "A", day("2025-12-29"), 1, D("99.00"), 1, 0, 0, 0),
            (2, "A", day("2025-12-30"), 10, D("10.00"), 1, 1, 0, 0),
            repeated,
            repeated,
            (4, "A", day("2026-03-20"), 7, D("6.00"), None, 0, 0, 0),
            (5, "A", day("2026-04-01"), 1, None, 0, 0, 0, 0),
            (6, "A", day("2026-07-02"), 1, D("2.50"), 0, 0, 0, 0),
            (7, None, day("2026-03-05"), 2, D("8.00"), 0, 2, 0, 0),
            (8, "B", None, 5, D("5.00"), 5, 5, 5, 5),
        ],
        schemas.USAGE,
    )


def test_balances_and_payment_habits(spark, bills):
    balances = billing.billing_outstanding_balance(bills)
    assert by_key(balances) == [
        ("A", 3, D("150.00"), D("70.00"), D("80.00"), 0, 1, 7.5),
        ("B", 2, D("30.00"), D("35.00"), D("-5.00"), 1, 0, 30.0),
    ]
    assert by_key(billing.payment_behavior(bills)) == [
        ("A", 3, D("33.33"), D("0.00"), D("33.33"), D("33.33"), 7.5, 10),
        ("B", 2, D("0.00"), D("50.00"), D("0.00"), D("0.00"), 30.0, 30),
    ]
    scores = spark.createDataFrame([("A", "High"), ("B", "Low"), ("C", "Low")], "customer_id string, risk_category string")
    assert rows(billing.outstanding_by_risk_category(balances, scores)) == [
        ("High", 1, 1, 3, D("150.00"), D("80.00"), 0, 1),
        ("Low", 2, 1, 2, D("30.00"), D("-5.00"), 1, 0),
    ]


def test_bills_per_month_and_status(bills):
    april = day("2026-04-01")
    assert rows(billing.billing_status_summary(bills)) == [
        (april, "Late", 1, 1, D("30.00"), D("35.00")),
        (april, "Paid", 1, 1, D("50.00"), D("50.00")),
        (april, "Unknown", 1, 0, D("0.00"), D("5.00")),
        (day("2026-05-01"), "Partial", 1, 1, D("50.00"), D("20.00")),
        (day("2026-06-01"), "Default", 1, 1, D("50.00"), D("0.00")),
        (None, "Unknown", 1, 1, D("0.00"), D("0.00")),
    ]


def test_usage_trend_compares_with_the_last_month_seen(usage):
    assert by_key(trends.usage_trend(usage, AS_OF)) == [
        ("A", day("2025-12-01"), 10.0, None, None),
        ("A", day("2026-03-01"), 5.5, 10.0, -4.5),
        ("A", day("2026-04-01"), None, 5.5, None),
        ("A", day("2026-07-01"), 2.5, None, None),
        (None, day("2026-03-01"), 8.0, None, None),
    ]


def test_monthly_totals(usage):
    assert rows(trends.monthly_usage_summary(usage)) == [
        (day("2025-12-01"), 2, 1, 11, D("109.00"), 2, 1, 0),
        (day("2026-03-01"), 3, 1, 9, D("19.00"), 2, 2, 1),
        (day("2026-04-01"), 1, 1, 1, D("0.00"), 0, 0, 0),
        (day("2026-07-01"), 1, 1, 1, D("2.50"), 0, 0, 0),
    ]


def test_audits(spark, usage):
    people = spark.createDataFrame(
        [
            customer("A", None, None, "1.00", None, None, False),
            customer("A", None, 3, None, None, None, False),
            customer("a", None, 3, None, None, None, False),
            customer(None, None, 3, "1.00", None, None, False),
        ],
        schemas.CUSTOMERS,
    )
    assert by_key(quality.null_audit(people, usage)) == [
        ("customers", "customer_id", 1),
        ("customers", "monthly_charges", 2),
        ("customers", "tenure_months", 1),
        ("usage_activity", "calls_made", 2),
        ("usage_activity", "customer_id", 1),
        ("usage_activity", "data_used_gb", 1),
    ]
    assert rows(quality.find_duplicates(people)) == [("A", 2)]
    assert by_key(quality.find_duplicates(people.union(people.where("customer_id IS NULL")))) == [("A", 2), (None, 2)]
    assert by_key(quality.key_violations(people, "customer_id")) == [("A", 2), (None, 1)]
    assert rows(quality.key_violations(usage, "activity_id")) == [(3, 2)]


def change(number, cid, when, op, churned=None, contract=None, charge=None):
    at = dt.datetime.fromisoformat(when)
    return (number, cid, at, op, contract, None, charge and D(charge), None, churned, None, None)


def test_last_change_of_a_customer_wins(spark):
    base = spark.createDataFrame(
        [customer(c, "Monthly", 1, "10.00", "Cash", "2026-05-01", False, city="Austin") for c in ("A", "B", "C", None)],
        schemas.CUSTOMERS,
    )
    last = change(1, "A", "2026-02-01", "upsert", True, "1 Year", "20.00")
    feed = spark.createDataFrame(
        [
            last,
            last,
            change(2, "A", "2026-01-01", "upsert", False, "2 Year", "30.00"),
            change(3, "B", "2026-01-05", "upsert", False),
            change(4, "B", "2026-01-05", "delete"),
            change(5, "D", "2026-01-01", "delete"),
            change(6, "D", "2026-01-02", "upsert", False, "Monthly", "5.00"),
        ],
        schemas.CUSTOMER_UPDATES,
    )
    merged = changes.apply_customer_updates(base, feed)
    assert merged.columns == base.columns
    columns = ["customer_id", "contract_type", "monthly_charges", "payment_method", "tenure_months", "churned", "city"]
    assert by_key(merged.select(columns)) == [
        ("A", "1 Year", D("20.00"), None, None, True, "Austin"),
        ("C", "Monthly", D("10.00"), "Cash", 1, False, "Austin"),
        ("D", "Monthly", D("5.00"), None, None, False, None),
    ]


def test_customers_who_came_back(spark):
    feed = spark.createDataFrame(
        [
            change(1, "back", "2026-01-01", "upsert", True),
            change(2, "back", "2026-01-02", "upsert", False),
            change(3, "left", "2026-01-01", "upsert", False),
            change(4, "left", "2026-01-02", "upsert", True),
            change(5, "unclear", "2026-01-01", "upsert", True),
            change(6, "unclear", "2026-01-02", "upsert", None),
            change(7, "deleted", "2026-01-02", "delete"),
            change(9, "same time", "2026-01-01", "upsert", True),
            change(8, "same time", "2026-01-01", "upsert", False),
        ],
        schemas.CUSTOMER_UPDATES,
    )
    flags = changes.previously_churned_flags(feed)
    assert by_key(flags) == [("back", 1, True), ("left", 1, False), ("same time", 1, False), ("unclear", 1, False)]
    scores = spark.createDataFrame([("back", False), ("new", False)], "customer_id string, previously_churned boolean")
    assert by_key(changes.risk_scores_with_history(scores, flags)) == [("back", True), ("new", False)]


def test_survival_curve(spark):
    people = [("Monthly", 1, True), ("Monthly", 2, False), ("Monthly", 2, True), ("Monthly", 3, False), ("Monthly", 9, None), (None, 0, True)]
    base = spark.createDataFrame(
        [customer(str(i), contract, tenure, None, None, None, churned) for i, (contract, tenure, churned) in enumerate(people)],
        schemas.CUSTOMERS,
    )
    got = rows(trends.retention_survival_curve(base))
    assert [r[:4] for r in got] == [
        ("Monthly", 0, 4, 0),
        ("Monthly", 1, 4, 1),
        ("Monthly", 2, 3, 1),
        ("Monthly", 3, 1, 0),
        (None, 0, 1, 1),
    ]
    assert [r[4] for r in got] == pytest.approx([1.0, 0.75, 0.5, 0.5, 0.0])


def test_churn_by_state_and_by_contract_and_tenure(spark):
    base = spark.createDataFrame(
        [
            customer("A", "Monthly", 2, "10.00", None, None, True, state="CA"),
            customer("B", "Monthly", 2, "20.00", None, None, False, state="CA"),
            customer("C", "Monthly", 5, "5.00", None, None, False),
            customer("D", None, 24, "7.00", None, None, True, state="TX"),
        ],
        schemas.CUSTOMERS,
    )
    assert rows(metrics.churn_by_state(base)) == [
        ("TX", 1, 1, D("100.00"), D("7.00")),
        ("CA", 2, 1, D("50.00"), D("15.00")),
        (None, 1, 0, D("0.00"), D("5.00")),
    ]
    assert rows(metrics.churn_by_contract_and_tenure(base)) == [
        ("Monthly", "0-3 months", 2, 1, D("50.00")),
        ("Monthly", "4-6 months", 1, 0, D("0.00")),
        (None, "13-24 months", 1, 1, D("100.00")),
    ]


def test_outcome_and_revenue_per_risk_category(spark):
    people = [("A", "10.00", True), ("B", "20.00", False), ("C", "30.00", False)]
    base = spark.createDataFrame([customer(c, None, 1, charge, None, None, left) for c, charge, left in people], schemas.CUSTOMERS)
    scores = spark.createDataFrame(
        [("A", "High", 7), ("B", "High", 6), ("C", "Low", 2)], "customer_id string, risk_category string, final_risk_score int"
    )
    assert rows(risk.churn_by_risk_category(scores, base)) == [
        ("High", 2, 1, D("50.00"), D("6.5")),
        ("Low", 1, 0, D("0.00"), D("2")),
    ]
    assert rows(risk.active_revenue_by_risk_category(scores, base)) == [
        ("High", 1, D("240.00"), D("40.00")),
        ("Low", 1, D("360.00"), D("60.00")),
    ]
