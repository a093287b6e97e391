"""Small worked cases: threshold edges, exact halves, NULLs, ties and dirty values.

All customers, usage rows and reasons here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from churnscope import schemas
from churnscope.operators import quality, cleaning, metrics, risk, trends

AS_OF = dt.date(2024, 6, 30)


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def customer(cid, contract, tenure, charge, payment, signup, churned, churn_date=None, reason=None, **extra):
    row = {f.name: None for f in schemas.CUSTOMERS.fields}
    row.update(
        customer_id=cid,
        contract_type=contract,
        tenure_months=tenure,
        monthly_charges=None if charge is None else D(charge),
        payment_method=payment,
        signup_date=_d(signup),
        churned=churned,
        churn_date=_d(churn_date),
        churn_reason=reason,
    )
    row.update(extra)
    return tuple(row[f.name] for f in schemas.CUSTOMERS.fields)


@pytest.fixture
def base(spark):
    rows = [
        customer("A", "Monthly", 2, "90.00", "Cash", "2024-04-10", False),
        customer("B", "Monthly", 2, "50.00", "Cash", "2024-04-20", False),
        customer("C", "1 Year", 6, "50.00", "PayPal", "2023-12-05", False),
        customer("D", "2 Year", 24, "20.00", "PayPal", "2022-06-15", False),
        customer("E", "Monthly", 3, "100.00", "Cash", "2023-12-15", True, "2024-03-15", "High Price"),
        customer("F", "1 Year", 12, "70.01", "PayPal", "2022-06-30", True, "2023-06-30", "Network Issues"),
    ]
    return spark.createDataFrame(rows, schemas.CUSTOMERS)


@pytest.fixture
def usage(spark):
    rows = [
        (1, "A", _d("2024-04-01"), 5, D("40.00"), 0, 3, 20, 2),
        (2, "A", _d("2024-05-30"), 5, D("10.00"), 0, 3, 12, 1),
        (3, "B", _d("2024-03-31"), 100, D("30.00"), 0, 5, 30, 3),
        (4, "C", _d("2024-06-16"), 30, D("5.00"), 0, 2, 15, 0),
        (5, "D", _d("2024-04-15"), 100, D("30.00"), 0, 0, 0, 0),
        (6, "D", _d("2024-06-30"), 100, D("20.00"), 0, 0, 0, 0),
        (7, "E", _d("2024-06-15"), 10, D("1.00"), 0, 5, 7, 2),
        (7, "E", _d("2024-06-15"), 10, D("1.00"), 0, 5, 7, 2),  # a repeated delivery counts once
    ]
    return spark.createDataFrame(rows, schemas.USAGE)


def test_scores_hit_every_edge(base, usage):
    scores = {r.customer_id: r for r in risk.customer_risk_scores(base, usage, AS_OF).collect()}
    expected = {
        "A": ((9, 10, 8, 10, 10, 10, 9), 9, "Critical"),
        "B": ((9, 10, 8, 0, 0, 0, 10), 6, "High"),
        "C": ((4, 5, 1, 3, 6, 0, 0), 4, "Medium"),
        "D": ((1, 1, 1, 0, 0, 0, 0), 1, "Low"),
        "E": ((9, 8, 4, 6, 3, 5, 5), 6, "High"),
        "F": ((4, 3, 8, 0, 0, 0, 10), 3, "Low"),
    }
    for cid, (factors, score, category) in expected.items():
        row = scores[cid]
        assert tuple(row[f] for f in risk.FACTORS) == factors, cid
        assert (row.final_risk_score, row.risk_category) == (score, category), cid


def test_churn_kpis(spark, base):
    assert [tuple(r) for r in metrics.overall_churn(base).collect()] == [(6, 2, D("33.33"))]
    empty = base.where("false")
    assert [tuple(r) for r in metrics.overall_churn(empty).collect()] == [(0, None, None)]
    assert [tuple(r) for r in metrics.churn_by_contract(base).collect()] == [
        ("1 Year", 2, 1, D("50.00"), D("60.01")),
        ("Monthly", 3, 1, D("33.33"), D("80.00")),
        ("2 Year", 1, 0, D("0.00"), D("20.00")),
    ]
    assert [tuple(r) for r in metrics.churn_by_tenure(base).collect()] == [
        ("0-3 months", 3, 1, D("33.33")),
        ("4-6 months", 1, 0, D("0.00")),
        ("7-12 months", 1, 1, D("100.00")),
        ("13-24 months", 1, 0, D("0.00")),
    ]
    assert [tuple(r) for r in metrics.top_churn_reasons(base).collect()] == [
        ("High Price", 1, D("50.00")),
        ("Network Issues", 1, D("50.00")),
    ]
    assert sorted(tuple(r) for r in metrics.churn_by_payment_method(base).collect()) == [
        ("Cash", 3, D("80.00"), D("33.33")),
        ("PayPal", 3, D("46.67"), D("33.33")),
    ]
    assert [tuple(r) for r in metrics.monthly_churn_trend(base, AS_OF).collect()] == [
        (dt.date(2024, 3, 1), 1, 2),
        (dt.date(2023, 6, 1), 1, 1),
    ]
    assert [tuple(r) for r in metrics.daily_snapshot(base, AS_OF).collect()] == [
        (AS_OF, 6, 2, D("33.33"), D("63.34"))
    ]
    assert [tuple(r) for r in metrics.executive_summary(base).collect()] == [
        ("Total Customers", "6"),
        ("Active Customers", "4"),
        ("Churned Customers", "2"),
        ("Churn Rate (%)", "33.33"),
        ("Avg Monthly Revenue", "$63.34"),
        ("Annual Revenue at Risk", "$2,040.12"),
    ]


def test_lists(base, usage):
    scores = risk.customer_risk_scores(base, usage, AS_OF)
    assert [r.customer_id for r in risk.high_risk_customers(scores, base).collect()] == ["A", "B"]
    assert [r.customer_id for r in risk.retention_targets(scores, base).collect()] == ["A"]
    assert [r.customer_id for r in cleaning.early_churners(base).collect()] == ["E"]


def test_spend_rank_and_decile(base):
    got = [(r.customer_id, r.spend_rank, r.spending_decile) for r in trends.spend_ranking(base).collect()]
    assert got == [("A", 1, 4), ("B", 2, 2), ("C", 2, 3), ("D", 4, 1)]


def test_spend_decile_matches_ntile_with_ties(spark):
    # 23 active customers over 5 prices with heavy ties; rank and ntile(10) by definition.
    rows = [customer(f"K{i:02d}", "Monthly", 5, f"{10 + (i % 5) * 10}.00", "Cash", "2024-01-01", False) for i in range(23)]
    base = spark.createDataFrame(rows, schemas.CUSTOMERS)
    got = trends.spend_ranking(base, limit=23).collect()
    ordered = sorted(rows, key=lambda r: (r[12], r[0]))
    n = len(ordered)
    q, m = divmod(n, 10)
    bucket = {}
    pos = 0
    for b in range(10):
        size = q + 1 if b < m else q
        for r in ordered[pos : pos + size]:
            bucket[r[0]] = b + 1
        pos += size
    for r in got:
        higher = sum(1 for o in rows if o[12] > r.monthly_charges)
        assert r.spend_rank == higher + 1
        assert r.spending_decile == bucket[r.customer_id]


def test_cohorts(base):
    assert [tuple(r) for r in trends.cohort_churn_change(base).collect()] == [
        (dt.date(2024, 4, 1), 2, 0, D("0.00"), D("50.00"), D("-50.00")),
        (dt.date(2023, 12, 1), 2, 1, D("50.00"), D("50.00"), D("0.00")),
        (dt.date(2022, 6, 1), 2, 1, D("50.00"), None, None),
    ]
    assert [tuple(r) for r in trends.cohort_retention(base).collect()] == [
        (dt.date(2024, 4, 1), 2, D("100.00"), D("0.00"), D("0.00"), D("0.00")),
        (dt.date(2023, 12, 1), 2, D("100.00"), D("100.00"), D("50.00"), D("0.00")),
        (dt.date(2022, 6, 1), 2, D("100.00"), D("100.00"), D("100.00"), D("100.00")),
    ]


def test_mom_change_rounds_unrounded_rate(spark):
    # 1 of 32 churned (3.125%) after a cohort at 50.00% gives -46.88.
    rows = [customer("P1", "Monthly", 5, "10.00", "Cash", "2024-01-10", True), customer("P2", "Monthly", 5, "10.00", "Cash", "2024-01-11", False)]
    rows += [customer(f"Q{i:02d}", "Monthly", 5, "10.00", "Cash", "2024-02-10", i == 0) for i in range(32)]
    got = trends.cohort_churn_change(spark.createDataFrame(rows, schemas.CUSTOMERS)).collect()
    assert got[0].churn_rate == D("3.13") and got[0].mom_change == D("-46.88")


def test_declining_usage_excludes_exact_threshold(spark):
    rows = [
        (1, "A", _d("2024-04-10"), 1, D("40.00"), 0, 0, 0, 0),
        (2, "A", _d("2024-05-10"), 1, D("10.00"), 0, 0, 0, 0),
        (3, "D", _d("2024-04-15"), 1, D("30.00"), 0, 0, 0, 0),
        (4, "D", _d("2024-06-30"), 1, D("20.00"), 0, 0, 0, 0),
    ]
    got = [tuple(r) for r in trends.declining_usage(spark.createDataFrame(rows, schemas.USAGE), AS_OF).collect()]
    assert got == [("A", dt.date(2024, 5, 1), D("-30.00"))]


def test_cleaning_cases(spark):
    rows = [
        customer("P", None, -4, "10.00", None, None, True, reason=" price TOO high ", age=17, dependents=None),
        customer("Q", None, None, "30.00", None, None, False, age=None, dependents=1),
        customer("R", None, 6, "-25.50", None, None, True, reason="slow-network", age=100, dependents=2, total_charges=D("153.00")),
        customer("S", None, 24, None, None, None, True, reason="EXPENSIVE", age=101, dependents=0),
        customer("T", None, 1, "20.00", None, None, False, reason="Unknown", age=30, dependents=0, total_charges=D("20.00")),
        customer("T", None, 2, "20.00", None, None, False, reason="Unknown", age=31, dependents=0, total_charges=D("40.00")),
        customer(None, None, 2, "20.00", None, None, False, reason="o'brien's réseau", age=40, dependents=0),
    ]
    base = cleaning.clean_customer_base(spark.createDataFrame(rows, schemas.CUSTOMERS))
    got = {r.customer_id: r for r in base.collect()}
    assert set(got) == {"P", "Q", "R", "S", None}
    p, q, r, s = got["P"], got["Q"], got["R"], got["S"]
    assert (p.age, p.dependents, p.tenure_months, p.total_charges, p.churn_reason) == (35, 0, 4, D("-40.00"), "High Price")
    assert (q.age, q.tenure_months, q.total_charges, q.churn_reason) == (None, 0, None, "Not Applicable")
    assert (r.age, r.monthly_charges, r.churn_reason) == (100, D("25.50"), "Slow-Network")
    assert (s.age, s.monthly_charges, s.total_charges, s.churn_reason) == (35, D("0.00"), None, "High Price")
    assert got[None].churn_reason == "O'Brien'S Réseau"
    groups = {r.customer_id: r.age_group for r in cleaning.clean_customers(base, AS_OF).collect()}
    assert groups["P"] == "35-49" and groups["Q"] == "50+" and groups["R"] == "50+" and groups["S"] == "35-49"


def test_fill_defaults_twice_fills_more(spark):
    rows = [customer("Q", None, None, "30.00", None, None, False)]
    once = cleaning.fill_defaults(spark.createDataFrame(rows, schemas.CUSTOMERS))
    assert once.collect()[0].total_charges is None
    assert cleaning.fill_defaults(once).collect()[0].total_charges == D("0.00")


def test_normalize_is_idempotent(spark, data_root):
    from churnscope import sources

    c = sources.customers(spark, f"{data_root}/odd")
    once = cleaning.normalize_reasons(c)
    twice = cleaning.normalize_reasons(once)
    assert once.exceptAll(twice).count() == 0


def test_state_history_spanning_partitions(spark):
    # One customer holds most changes and spans many range partitions; made-up rows.
    rows = []
    for i in range(300):
        rows.append((i + 1, "HOT", dt.datetime(2026, 1, 1) + dt.timedelta(hours=i // 2), "upsert"))
    rows += [(1000 + i, f"C{i}", dt.datetime(2026, 2, 1), "upsert") for i in range(20)]
    rows.append((5000, "C3", dt.datetime(2026, 2, 1), "delete"))  # same time: ordered by update_id
    feed = spark.createDataFrame(
        [(u, c, t, op, None, None, None, None, None, None, None) for u, c, t, op in rows], schemas.CUSTOMER_UPDATES
    ).repartition(5)
    # Seven range partitions, not coalesced, so the hot customer crosses partition boundaries.
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        from churnscope.operators import changes

        got = {r.update_id: (r.valid_to, r.is_current) for r in changes.customer_state_history(feed).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    by_customer = {}
    for u, c, t, _ in rows:
        by_customer.setdefault(c, []).append((t, u))
    for c, changes_ in by_customer.items():
        changes_.sort()
        for (t, u), nxt in zip(changes_, changes_[1:] + [None]):
            assert got[u] == ((nxt[0], False) if nxt else (None, True)), (c, u)


def test_orphans_are_rows_of_unknown_customers(spark):
    customers = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "customer_id string")
    usage = spark.createDataFrame([(1, "a"), (2, "A"), (3, " a"), (4, None), (5, "c"), (5, "c")], "activity_id long, customer_id string")
    assert sorted(r.activity_id for r in quality.orphan_rows(usage, customers).collect()) == [2, 3, 5, 5]
