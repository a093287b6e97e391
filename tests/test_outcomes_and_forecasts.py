"""Backtests, forecasts and reports of change on a few rows, with the expected rows worked out by hand.

All customers, bills, usage and changes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D
from fractions import Fraction

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from churnscope import schemas, sources
from churnscope.functions.order import with_nearest
from churnscope.operators import backtest, billing, changes, forecast, generate, metrics, paths, risk, shifts, usage_ids, value
from churnscope.plans import erasure, jobs, tables
from churnscope.plans.storage import write_table

from .test_golden import customer
from .test_worked_rows import by_key, change, day, rows

MARCH, JUNE = day("2026-03-31"), day("2026-06-30")


def used(number, cid, when, calls=1, gb="1.00", tickets=0, delay=0, complaints=0):
    return (number, cid, when and day(when), calls, gb and D(gb), 0, tickets, delay, complaints)


@pytest.fixture
def people(spark):
    return spark.createDataFrame(
        [
            customer("stays", "Monthly", 99, "10.00", None, "2026-01-31", False),
            customer("leaves", "Monthly", 99, "10.00", None, "2026-01-31", True, "2026-06-29"),
            customer("leaves later", "Monthly", 99, "10.00", None, "2026-01-31", True, "2026-06-30"),
            customer("left that day", "Monthly", 99, "10.00", None, "2026-01-31", True, "2026-03-31"),
            customer("not yet", "Monthly", 99, "10.00", None, "2026-04-01", False),
            customer("new", "2 Year", 99, "10.00", None, "2026-03-31", False),
            customer("no date", "Monthly", 99, "10.00", None, "2026-01-31", True),
            customer("unknown", "Monthly", 99, "10.00", None, "2026-01-31", None),
            customer("no signup", "Monthly", 99, "10.00", None, None, False),
            customer(None, "Monthly", 99, "10.00", None, "2026-01-31", False),
        ],
        schemas.CUSTOMERS,
    )


def test_customers_are_scored_as_they_stood(spark, people):
    repeated = used(1, "stays", "2025-12-31", complaints=3)
    usage = spark.createDataFrame(
        [repeated, repeated, used(2, "stays", "2025-12-30", tickets=9), used(3, "stays", "2026-04-01", tickets=9), used(4, None, "2026-03-01")],
        schemas.USAGE,
    )
    scored = backtest.past_scores(people, usage, [MARCH])
    found = scored.select("customer_id", "tenure_months", "final_risk_score", "risk_inactivity_factor", "risk_complaint_factor")
    # 2.25 + 2.00 + 1.20 + 0.45 + 0.50 with a complaint in the window; 2.25 + 2.00 + 1.20 + 0.50 without usage.
    assert by_key(found) == [("leaves", 2, 6, 10, 0), ("leaves later", 2, 6, 10, 0), ("new", 0, 4, 10, 0), ("stays", 2, 6, 9, 10)]
    report = backtest.risk_score_backtest(people, usage, [day("2026-02-28"), MARCH])
    assert rows(report) == [
        # In February, nine tickets were still in the window, and one customer left on the last day of March.
        (day("2026-02-28"), "Critical", 1, 0, D("0.00")),
        (day("2026-02-28"), "High", 3, 1, D("33.33")),
        (MARCH, "High", 3, 1, D("33.33")),
        (MARCH, "Medium", 1, 0, D("0.00")),
    ]


@pytest.fixture(scope="module")
def small(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return jobs.base(spark, folder), sources.usage(spark, folder)


def test_forecast_ranks_better_than_the_rules(spark, data_root, small):
    base, usage = small
    found = jobs.run_churn_forecast(spark, f"{data_root}/sf0.01")
    assert {r.as_of: r["count"] for r in found.groupBy("as_of").count().collect()} == {
        d: backtest.subscribed_on(base, [d]).count() for d in (MARCH, JUNE)
    }
    known = backtest.past_scores(base, usage, [MARCH]).select(
        "as_of", "customer_id", F.col("final_risk_score").cast("double").alias("score"), backtest.left_within().cast("double").alias("label")
    )
    both = found.join(known, ["as_of", "customer_id"]).cache()
    area = BinaryClassificationEvaluator()
    assert both.where("label = 1").count() >= 100
    assert area.setRawPredictionCol("churn_probability").evaluate(both) > area.setRawPredictionCol("score").evaluate(both) + 0.02


def test_later_usage_and_departures_change_no_forecast(spark, small, scratch_dir):
    base, usage = small
    later = F.date_add(F.lit(MARCH), 1)
    store = lambda folder: lambda df, name: write_table(df, f"{scratch_dir}/{folder}/{name}")
    before = {r.customer_id: r.churn_probability for r in forecast.churn_forecast(base, usage, [MARCH], store("a")).collect()}
    known = usage.where((F.col("activity_date") <= MARCH) | F.col("activity_date").isNull())
    flood = usage.where("activity_date IS NOT NULL").withColumns({"activity_id": -F.col("activity_id") - 1, "activity_date": later})
    leaves = (F.col("churned") == F.lit(False)) & (F.pmod(F.xxhash64("customer_id"), F.lit(3)) == 0)
    gone = base.select(
        *[
            F.when(leaves, {"churned": F.lit(True), "churn_date": later, "tenure_months": F.lit(0), "churn_reason": F.lit("Moved")}[c])
            .otherwise(F.col(c)).alias(c) if c in ("churned", "churn_date", "tenure_months", "churn_reason") else F.col(c)
            for c in base.columns
        ]
    )
    after = {r.customer_id: r.churn_probability for r in forecast.churn_forecast(gone, known.union(flood), [MARCH], store("b")).collect()}
    assert len(before) > 1000 and before == pytest.approx(after, abs=1e-6)


def test_forecast_before_anyone_left(spark, people, scratch_dir):
    found = forecast.churn_forecast(people, spark.createDataFrame([], schemas.USAGE), [MARCH], lambda df, name: write_table(df, f"{scratch_dir}/{name}"))
    assert {r.churn_probability for r in found.collect()} == {0.0}


def test_revenue_movement(spark):
    bill = lambda i, cid, month, due: (i, cid, day(month), due and D(due), None, None, None)
    twice = bill(1, "A", "2026-01-01", "10.00")
    bills = spark.createDataFrame(
        [
            twice, twice, bill(2, "A", "2026-01-20", "5.00"), bill(3, "A", "2026-02-01", "20.00"), bill(4, "B", "2026-01-01", "7.00"),
            bill(5, "C", "2026-02-01", None), bill(6, "A", "2026-05-01", "1.00"), bill(7, "C", "2026-05-09", "3.00"), bill(8, None, "2026-07-01", "9.00"),
            bill(9, "A", "2026-06-01", "0.25"),
        ],
        schemas.BILLING,
    )
    money = lambda *values: tuple(D(v) for v in values)
    assert rows(billing.monthly_revenue_movement(bills)) == [
        (day("2026-01-01"), *money("0.00", "22.00", "0.00", "0.00", "0.00", "0.00", "22.00"), 0, 0),
        (day("2026-02-01"), *money("22.00", "0.00", "0.00", "5.00", "0.00", "7.00", "20.00"), 2, 1),
        (day("2026-03-01"), *money("20.00", "0.00", "0.00", "0.00", "0.00", "20.00", "0.00"), 2, 2),
        (day("2026-04-01"), *money("0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00"), 0, 0),
        (day("2026-05-01"), *money("0.00", "0.00", "4.00", "0.00", "0.00", "0.00", "4.00"), 0, 0),
        (day("2026-06-01"), *money("4.00", "0.00", "0.00", "0.00", "0.75", "3.00", "0.25"), 2, 1),
    ]
    assert rows(billing.monthly_revenue_movement(bills.limit(0))) == []


def test_plan_changes_and_departures(spark):
    feed = [
        change(1, "A", "2026-01-01", "upsert", False, "Monthly", "10.00"),
        change(2, "A", "2026-01-02", "upsert", False, "2 Year", "8.00"),
        change(3, "A", "2026-04-02", "upsert", True, "2 Year", "8.00"),
        change(4, "A", "2026-04-03", "upsert", False, "Monthly", "9.00"),
        change(5, "B", "2026-01-01", "upsert", False, "1 Year", None),
        change(6, "B", "2026-01-05", "delete"),
        change(7, "B", "2026-02-01", "upsert", False, "1 Year", "5.00"),
        change(8, "B", "2026-03-01", "upsert", False, "Monthly", "5.00"),
        change(9, "B", "2026-05-31", "upsert", True, "Monthly", "5.00"),
        change(10, "C", "2026-03-01", "upsert", None, "Monthly", "5.00"),
        change(11, "C", "2026-03-02", "upsert", False, "2 Year", "5.00"),
    ]
    found = changes.plan_change_outcomes(spark.createDataFrame(feed[:3] + feed, schemas.CUSTOMER_UPDATES), day("2026-04-02"))
    # B's departure comes 91 days after its change to a shorter contract, A's 90 days after its own.
    assert rows(found) == [
        ("Longer contract", 1, 1, D("100.00")),
        ("Lower price", 1, 1, D("100.00")),
        ("No change", 1, 0, D("0.00")),
        ("Shorter contract", 1, 0, D("0.00")),
    ]


def test_nearest_values_reach_across_ranges(spark):
    draw = random.Random(3)
    found = [(c, i, draw.choice([None, None, None, i])) for c, n in (("hot", 3000), ("b", 5), ("z", 40)) for i in range(n)]
    draw.shuffle(found)
    df = spark.createDataFrame(found, "c string, i int, v int").repartition(5)
    got = with_nearest(df, ["c", "i"], {"earlier": F.col("v")}, {"later": F.col("v")}).collect()
    ordered = sorted(found, key=lambda r: r[:2])
    values = [v for _, _, v in ordered]
    earlier, later, seen = [], [], None
    for v in values:
        earlier.append(seen)
        seen = seen if v is None else v
    seen = None
    for v in reversed(values):
        later.append(seen)
        seen = seen if v is None else v
    assert sorted(got, key=lambda r: r[:2]) == [(*r, e, x) for r, e, x in zip(ordered, earlier, reversed(later), strict=True)]


def test_usage_counts_under_the_contract_of_its_day(spark):
    usage = spark.createDataFrame(
        [
            used(1, "A", "2026-01-01"), used(2, "A", "2026-01-05", 2), used(2, "A", "2026-01-05", 2), used(3, "A", "2026-01-31", 3, None),
            used(4, "B", "2026-01-02"), used(5, "X", "2026-01-02"), used(6, None, "2026-01-02"), used(7, "A", None), used(8, "A", "2026-02-01", None),
        ],
        schemas.USAGE,
    )
    feed = spark.createDataFrame(
        [
            change(1, "A", "2026-01-05 08:00:00", "upsert", False, "2 Year"),
            change(2, "A", "2026-01-05 23:00:00", "upsert", False, "Monthly"),
            change(3, "A", "2026-02-01 23:00:00", "delete"),
        ],
        schemas.CUSTOMER_UPDATES,
    )
    base = spark.createDataFrame([customer(c, "1 Year", 1, None, None, None, False) for c in ("A", "B", None)], schemas.CUSTOMERS)
    january = day("2026-01-01")
    assert rows(changes.usage_by_plan_in_force(usage, feed, base)) == [
        (january, "1 Year", 1, 1, 1, D("1.00")),
        (january, "Monthly", 2, 1, 5, D("1.00")),
        (january, None, 3, 2, 3, D("3.00")),
        (day("2026-02-01"), None, 1, 1, 0, D("1.00")),
    ]


def test_misspelt_ids_are_repaired(spark, scratch_dir):
    known = spark.createDataFrame([customer(c, None, 1, None, None, None, False) for c in ("C1", "C1", "c2", "C2", "Ä3", " C4", None)], schemas.CUSTOMERS)
    ids = ["C1", " c1 ", "C2", "C2 ", "ä3", "C4", None, "\tC1", ""]
    usage = spark.createDataFrame([used(i, c, "2026-01-01") for i, c in enumerate(ids)] * 2, schemas.USAGE)
    wanted = [
        (0, "C1", "exact"), (1, "C1", "repaired"), (2, "C2", "exact"), (3, "C2 ", "unknown"), (4, "ä3", "unknown"),
        (5, " C4", "repaired"), (6, None, "missing"), (7, "\tC1", "unknown"), (8, "", "unknown"),
    ]
    for _ in range(2):
        stored = tables.repair_usage_customers(usage, known, f"{scratch_dir}/usage")
        assert stored.columns == [*schemas.USAGE_COLUMNS, "id_status"]
        assert sorted(stored.select("activity_id", "customer_id", "id_status").collect()) == wanted
    usable = spark.read.parquet(f"{scratch_dir}/usage/stored_as=usage")
    quarantine = spark.read.parquet(f"{scratch_dir}/usage/stored_as=quarantine")
    assert sorted(r.activity_id for r in usable.collect()) == [i for i, _, s in wanted if s in usage_ids.USABLE]
    assert usable.count() + quarantine.count() == len(wanted)


def test_expected_revenue(spark):
    base = spark.createDataFrame(
        [
            customer("A", "Monthly", 0, "10.00", None, None, False), customer("B", "Monthly", 1, "10.00", None, None, True),
            customer("C", "Monthly", 2, "20.00", None, None, False), customer("D", None, 0, "0.00", None, None, False),
            customer("E", None, 3, "5.00", None, None, True), customer(None, "Monthly", 2, "5.00", None, None, False),
        ],
        schemas.CUSTOMERS,
    )
    # On Monthly, 1 of the 3 who reach month 1 leaves in it; without a contract type everyone leaves in month 3.
    found = by_key(value.expected_customer_revenue(base))
    assert [r[:4] for r in found] == [("A", "Monthly", 0, D("10.00")), ("C", "Monthly", 2, D("20.00")), ("D", None, 0, D("0.00"))]
    assert [r[4:] for r in found] == [pytest.approx((2 / 3, 80.0)), (1.0, 240.0), (0.0, 0.0)]


def best_split(values):
    """The level shift by its definition, in fractions."""
    spread = lambda part: sum((v - Fraction(sum(part), len(part))) ** 2 for v in part)
    if len(values) < 6 or len(set(values)) == 1:
        return None
    left = {k: spread(values[:k]) + spread(values[k:]) for k in range(3, len(values) - 2)}
    k = min(left, key=lambda k: (left[k], k))
    share = (1 - left[k] / spread(values)) * 10_000
    return k, sum(values[:k]), int(share + Fraction(1, 2))


def test_level_shift_equals_its_definition():
    draw = random.Random(5)
    for _ in range(400):
        values = [draw.choice([0, 1, 1, 5, 10**15]) for _ in range(draw.randrange(3, 12))]
        assert shifts.level_shift(values) == best_split(values), values


def test_change_points(spark):
    usage = [used(i, "A", f"2026-01-{i:02}", gb="1.00" if i < 5 else "3.00") for i in range(1, 9) if i != 3]
    usage += [used(20, "A", "2026-01-08", gb="0.50"), used(21, "A", "2026-01-03", gb=None), used(1, "A", "2026-01-01"), used(22, None, "2026-01-03")]
    usage += [used(30 + i, "flat", f"2026-02-{i:02}") for i in range(1, 9)] + [used(50 + i, "short", f"2026-02-{i:02}", gb=f"{i}.00") for i in range(1, 6)]
    # Daily sums 1, 1, 1, 3, 3, 3, 3.5: the means 1 and 3.125 leave 0.1875 of 7.9286.
    found = rows(shifts.usage_change_points(spark.createDataFrame(usage, schemas.USAGE)))
    assert found == [("A", dt.date(2026, 1, 5), 3, 4, 1.0, 3.125, D("0.9764"))]


def test_churn_ratios_of_contracts(spark):
    people = [("Monthly", True), ("Monthly", True), ("Monthly", False), ("1 Year", True), ("1 Year", False), ("1 Year", None), ("2 Year", False), (None, True), ("monthly", True)]
    base = spark.createDataFrame(people, "contract_type string, churned boolean")
    assert by_key(metrics.contract_churn_ratios(base)) == [
        ("1 Year", "2 Year", None), ("1 Year", "Monthly", D("0.50")), ("2 Year", "1 Year", D("0.00")), ("2 Year", "Monthly", D("0.00")),
        ("Monthly", "1 Year", D("2.00")), ("Monthly", "2 Year", None),
    ]
    assert {r.churn_ratio for r in metrics.contract_churn_ratios(base.limit(0)).collect()} == {None}


def test_payment_history_raises_the_score(spark, people):
    usage = spark.createDataFrame([], schemas.USAGE)
    scores = risk.customer_risk_scores(people, usage, JUNE).where("customer_id IN ('stays', 'leaves', 'new', 'not yet')")
    statuses = {"stays": ["DEFAULT", "Paid", None, "x"], "leaves": [" late", "Late", "Paid"], "new": ["Default", "Default", "Late"]}
    given = [(c, s) for c, found in statuses.items() for s in found]
    bills = [(i, c, None, None, None, s, None) for i, (c, s) in enumerate(given)]
    found = billing.payment_risk_factor(scores, spark.createDataFrame(bills * 2, schemas.BILLING))
    assert by_key(found.select("customer_id", "default_share", "late_share", "risk_payment_history_factor")) == [
        ("leaves", 0.0, pytest.approx(2 / 3), 6), ("new", pytest.approx(2 / 3), pytest.approx(1 / 3), 10), ("not yet", 0.0, 0.0, 0), ("stays", 0.25, 0.0, 6)
    ]
    before = {r.customer_id: r.final_risk_score for r in scores.collect()}
    after = {r.customer_id: r.final_risk_score for r in found.collect()}
    assert {c: after[c] - before[c] for c in after} == {"leaves": 1, "new": 1, "not yet": 0, "stays": 1}


def test_churn_details_fit_signup_and_tenure(spark):
    people = spark.createDataFrame(
        [
            customer("A", None, 1, None, None, "2024-01-31", True, "2020-01-01", "x"), customer("B", None, -1, None, None, "2024-03-31", True),
            customer("C", None, None, None, None, "2024-03-31", True, "2020-01-01"), customer("D", None, 1, None, None, "2024-01-31", None, "2020-01-01", "x"),
            customer("A", None, 2, None, None, "2024-01-31", True),
        ],
        schemas.CUSTOMERS,
    )
    found = generate.assign_churn_details(people)
    assert found.columns == people.columns
    assert sorted((r.customer_id, str(r.churn_date)) for r in found.collect()) == [
        ("A", "2024-02-29"), ("A", "2024-03-31"), ("B", "2024-02-29"), ("C", "None"), ("D", "2020-01-01")
    ]
    assert len({r.churn_reason for r in found.where("customer_id = 'A'").collect()}) == 1
    assert found.where("customer_id = 'D'").first().churn_reason == "x"
    many = spark.range(20_000).selectExpr("concat('CUST', id) AS customer_id", "true AS churned", "date'2024-01-01' AS signup_date", "3 AS tenure_months", "date'2024-01-01' AS churn_date", "'' AS churn_reason")
    shares = [r["count"] / 20_000 for r in generate.assign_churn_details(many).groupBy("churn_reason").count().collect()]
    assert len(shares) == 7 and all(abs(x - 1 / 7) < 5 * (6 / 49 / 20_000) ** 0.5 for x in shares)


def test_bills_are_loaded_once_and_typed(spark, scratch_dir):
    raw = [(1, "A", "2026-01-01", 10.5, None, " Paid ", None), (1, "A", "2026-01-01", 10.5, None, " Paid ", None), (2, None, None, None, 3.0, None, "2026-02-03")]
    spark.createDataFrame(raw, "billing_id long, customer_id string, billing_month string, amount_due double, amount_paid double, payment_status string, payment_date string").select(
        "billing_id", "customer_id", F.to_date("billing_month").alias("billing_month"), F.col("amount_due").cast("decimal(10,2)"),
        F.col("amount_paid").cast("decimal(10,2)"), "payment_status", F.to_date("payment_date").alias("payment_date"), F.lit("extra").alias("note"),
    ).write.parquet(f"{scratch_dir}/raw")
    for _ in range(2):
        loaded = sources.load_billing(spark, f"{scratch_dir}/raw", f"{scratch_dir}/bills")
        assert [f.dataType for f in loaded.schema] == [f.dataType for f in schemas.BILLING] and loaded.columns == schemas.BILLING.names
        assert by_key(loaded) == [(1, "A", day("2026-01-01"), D("10.50"), None, " Paid ", None), (2, None, None, None, D("3.00"), None, day("2026-02-03"))]
    too_long = spark.createDataFrame([(3, "A", None, None, None, "x" * 500, None)], schemas.BILLING)
    too_long.write.parquet(f"{scratch_dir}/long")
    with pytest.raises(Exception, match="payment_status longer than"):
        sources.load_billing(spark, f"{scratch_dir}/long", f"{scratch_dir}/none")


def test_profiles_and_declining_targets(spark):
    base = spark.createDataFrame(
        [
            customer("A", "Monthly", 5, "60.00", "Cash", "2026-01-01", False, age=24), customer("B", "2 Year", 24, "70.00", "Cash", "2024-06-01", True, age=50),
            customer(None, "Monthly", 5, "60.00", "Cash", "2026-01-01", False), customer("C", "Monthly", 1, "20.00", None, "2026-05-01", False),
        ],
        schemas.CUSTOMERS,
    )
    usage = spark.createDataFrame([used(1, "A", "2026-06-01", 4, "3.00"), used(2, "A", "2026-06-03", 5, None)], schemas.USAGE)
    behavior = risk.customer_behavior(base, usage, JUNE)
    scores = risk.score_behavior(behavior, JUNE)
    # A: 2.25 + 1.60 + 1.20 + 0.25; B: 0.25 + 0.20 + 1.20 + 0.50; C: 2.25 + 2.00 + 1.20 + 0.50.
    assert by_key(risk.customer_profile(base, behavior, scores)) == [
        ("A", "18-24", "New (<6 months)", "Monthly", "Cash", D("60.00"), False, 2, 4.5, 3.0, day("2026-06-03"), 5, "Medium"),
        ("B", "50+", "Loyal (2+ years)", "2 Year", "Cash", D("70.00"), True, 0, 0.0, 0.0, None, 2, "Low"),
        ("C", "50+", "New (<6 months)", "Monthly", None, D("20.00"), False, 0, 0.0, 0.0, None, 6, "High"),
    ]
    declining = spark.createDataFrame([("A", D("-20.00")), ("B", D("-30.00")), ("C", D("-11.00")), ("X", D("-99.00"))], "customer_id string, avg_monthly_decline decimal(12,2)")
    assert rows(risk.declining_high_risk_targets(declining, scores, base)) == [("C", D("-11.00"), 6, "High", D("20.00"))]
    assert rows(risk.declining_high_risk_targets(declining, scores, base, 5)) == [("A", D("-20.00"), 5, "Medium", D("60.00")), ("C", D("-11.00"), 6, "High", D("20.00"))]


def test_paths_of_troubles(spark):
    base = spark.createDataFrame(
        [
            customer("A", None, 1, None, None, None, True, "2026-03-31"), customer("B", None, 1, None, None, None, False), customer("C", None, 1, None, None, None, True, "2026-05-01"),
            customer("early", None, 1, None, None, None, True, "2025-09-30"), customer("unclear", None, 1, None, None, None, None), customer(None, None, 1, None, None, None, False),
        ],
        schemas.CUSTOMERS,
    )
    usage = spark.createDataFrame(
        [
            used(1, "A", "2025-12-30", complaints=1), used(2, "A", "2025-12-31", complaints=1), used(3, "A", "2026-03-21", tickets=1, delay=4), used(4, "A", "2026-03-21", tickets=2),
            used(5, "A", "2026-04-01", complaints=1), used(6, "B", "2026-04-01", complaints=1), used(7, "B", "2026-04-02", tickets=1), used(8, "B", "2026-04-03", complaints=1),
            used(9, "B", "2026-04-04", delay=1), used(10, None, "2026-04-01", complaints=1), used(11, "C", "2026-04-21"),
        ],
        schemas.USAGE,
    )
    assert rows(paths.paths_to_churn(base, usage, day("2025-10-01"), JUNE)) == [
        ("Complaint > Late payment > Support ticket", 1, 1, D("100.00"), 10.0),
        ("None", 1, 1, D("100.00"), None),
        ("Support ticket > Complaint > Late payment", 1, 0, D("0.00"), None),
    ]


def test_bills_are_reconciled_with_subscriptions(spark):
    base = spark.createDataFrame(
        [
            customer("A", None, 1, "10.00", None, "2026-02-15", False), customer("B", None, 1, "10.00", None, "2025-01-01", True, "2026-01-02"),
            customer("C", None, 1, "0.00", None, "2025-01-01", False),
        ],
        schemas.CUSTOMERS,
    )
    everyone = base.union(spark.createDataFrame([customer("dropped", None, 1, "10.00", None, "2025-01-01", False)], schemas.CUSTOMERS))
    given = [("A", 1, "10.00"), ("A", 3, "4.00"), ("A", 3, "6.01"), ("B", 1, "9.99"), ("B", 2, None), ("C", 1, "5.00"), ("dropped", 1, "5.00"), ("X", 1, "5.00"), (None, 3, "1.00"), (None, 3, "2.00")]
    bills = [(i, c, dt.date(2026, m, 9), due and D(due), None, None, None) for i, (c, m, due) in enumerate(given)]
    money = lambda *values: tuple(D(v) for v in values)
    assert by_key(billing.billing_reconciliation(everyone, base, spark.createDataFrame(bills * 2, schemas.BILLING))) == [
        ("A", day("2026-01-01"), "Not subscribed", *money("0.00", "10.00", "10.00")),
        ("A", day("2026-02-01"), "Not billed", *money("10.00", "0.00", "-10.00")),
        ("A", day("2026-03-01"), "Above price", *money("10.00", "10.01", "0.01")),
        ("B", day("2026-01-01"), "Below price", *money("10.00", "9.99", "-0.01")),
        ("B", day("2026-02-01"), "Not subscribed", *money("0.00", "0.00", "0.00")),
        ("X", day("2026-01-01"), "Unknown customer", *money("0.00", "5.00", "5.00")),
        (None, day("2026-03-01"), "Unknown customer", *money("0.00", "3.00", "3.00")),
    ]


def test_deleted_customers_leave_no_trace(spark, scratch_dir):
    feed = [
        change(1, "A", "2026-01-01", "upsert", False), change(2, "A", "2026-01-02", "delete"), change(3, " a", "2025-01-02", "upsert", False),
        change(4, "B", "2026-01-01", "delete"), change(5, "B", "2026-01-01", "upsert", False), change(2, "A", "2026-01-02", "delete"),
    ]
    given = {
        "customers": spark.createDataFrame([customer(c, None, 1, None, None, None, False) for c in ("A", "A", "a ", "B", None, "Ä")], schemas.CUSTOMERS),
        "usage_activity": spark.createDataFrame([used(i, c, None) for i, c in enumerate(("A", "B", "B", None))], schemas.USAGE),
        "billing_history": spark.createDataFrame([], schemas.BILLING),
        "customer_updates": spark.createDataFrame(feed, schemas.CUSTOMER_UPDATES),
    }
    wanted = [("billing_history", 0, 0, 0), ("customer_updates", 6, 2, 4), ("customers", 6, 3, 3), ("usage_activity", 4, 1, 3)]
    for _ in range(2):
        assert by_key(erasure.erase_deleted_customers(given, f"{scratch_dir}/first")) == wanted
    kept = {name: spark.read.parquet(f"{scratch_dir}/first/{name}") for name in given}
    assert sorted(str(r.customer_id) for r in kept["customers"].collect()) == ["B", "None", "Ä"]
    assert sorted((r.customer_id, r.op) for r in kept["customer_updates"].collect()) == [("A", "delete"), ("A", "delete"), ("B", "delete"), ("B", "upsert")]
    assert by_key(erasure.erase_deleted_customers(kept, f"{scratch_dir}/second")) == [(name, after, 0, after) for name, _, _, after in wanted]


def _week_of_usage(spark, people: int):
    """Made-up usage: every customer has a row on each of seven days, two gigabytes from the fourth day on, one before."""
    return spark.range(people * 7).selectExpr(
        "id AS activity_id",
        "concat('c', id div 7) AS customer_id",
        "date_add(DATE'2026-03-01', CAST(id % 7 AS INT)) AS activity_date",
        "1 AS calls_made",
        "CAST(IF(id % 7 < 3, 1, 2) AS DECIMAL(5,2)) AS data_used_gb",
        "1 AS sms_sent",
        "0 AS support_tickets",
        "0 AS payment_delay_days",
        "0 AS complaints_filed",
    )


def test_past_usage_takes_more_tasks_as_it_grows(spark, monkeypatch):
    monkeypatch.setattr("churnscope.functions.rows.ROWS_PER_TASK", 20)
    usage = _week_of_usage(spark, 40)
    found = backtest.usage_before(usage.union(usage), [MARCH])
    assert found.rdd.getNumPartitions() == 1 + 2 * 280 // 20
    assert {(r.total_activities, r.avg_calls, str(r.last_activity_date)) for r in found.collect()} == {(7, 1.0, "2026-03-07")}
    assert found.count() == 40


def test_change_points_take_more_tasks_as_usage_grows(spark, monkeypatch):
    monkeypatch.setattr("churnscope.functions.rows.ROWS_PER_TASK", 20)
    found = shifts.usage_change_points(_week_of_usage(spark, 40))
    assert found.rdd.getNumPartitions() == 1 + 280 // 20
    assert {r[1:] for r in found.collect()} == {(dt.date(2026, 3, 4), 3, 4, 1.0, 2.0, D("1.0000"))}
