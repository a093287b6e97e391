"""Learned outputs by held-out quality, and generated usage by its distribution and determinism."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from churnscope import sources
from churnscope.operators import cleaning, generate, models, risk, topics

AS_OF = dt.date(2026, 6, 30)


def _features(spark, folder):
    base = cleaning.clean_customer_base(sources.customers(spark, folder))
    behavior = risk.customer_behavior(base, sources.usage(spark, folder), AS_OF)
    return base, behavior, models.model_features(base, behavior, AS_OF).cache()


def test_probability_beats_rule_score_on_holdout(spark, data_root):
    base, behavior, feats = _features(spark, f"{data_root}/sf0.01")
    probs = models.churn_probability_scores(feats)
    assert probs.count() == feats.count()
    scores = risk.score_behavior(behavior, AS_OF).select("customer_id", F.col("final_risk_score").cast("double"))
    held = (
        feats.where(F.col("label").isNotNull() & models.holdout_flag(F.col("customer_id")))
        .select("customer_id", "label")
        .join(probs, "customer_id")
        .join(scores, "customer_id")
    )
    ev = BinaryClassificationEvaluator(labelCol="label")
    model_auc = ev.setRawPredictionCol("churn_probability").evaluate(held)
    rule_auc = ev.setRawPredictionCol("final_risk_score").evaluate(held)
    assert model_auc >= 0.70 and model_auc >= rule_auc
    bounds = probs.agg(F.min("churn_probability"), F.max("churn_probability")).collect()[0]
    assert 0.0 <= bounds[0] and bounds[1] <= 1.0


def test_segments_cover_every_customer(spark, data_root):
    _, _, feats = _features(spark, f"{data_root}/sf0.01")
    seg = models.customer_segments(feats, k=5)
    assert seg.count() == feats.count() == seg.select("customer_id").distinct().count()
    assert seg.select("segment").distinct().count() <= 5


def test_segment_rates_and_calibration_account_for_everyone(spark, data_root):
    base, _, feats = _features(spark, f"{data_root}/sf0.01")
    rates = models.segment_churn_rates(models.customer_segments(feats, k=4), base).collect()
    assert sum(r.customers for r in rates) == feats.count()
    assert sum(r.churned for r in rates) == feats.where(F.col("label") == 1.0).count()
    cal = models.probability_calibration(models.churn_probability_scores(feats), feats).collect()
    assert sum(r.customers for r in cal) == feats.where(F.col("label").isNotNull() & models.holdout_flag(F.col("customer_id"))).count()
    assert all(r.band_from <= r.mean_probability <= r.band_to for r in cal)
    # Bands with enough customers should be roughly calibrated.
    assert all(abs(r.observed_rate - r.mean_probability) < 0.25 for r in cal if r.customers >= 100)


def test_fitted_weights_are_non_negative_and_sum_to_100(spark, data_root):
    base, behavior, _ = _features(spark, f"{data_root}/sf0.01")
    w = models.fit_risk_weights(risk.risk_factors(behavior, AS_OF), base).collect()
    assert len(w) == 7 and all(r.fitted_weight >= 0 for r in w)
    assert abs(sum(r.fitted_weight for r in w) - 100) < 0.1
    # Weights fitted to outcomes rank held-out churn at least as well as the fixed ones.
    assert w[0].fitted_auc >= w[0].default_auc - 0.01


def test_topics_cover_all_churned_reasons(spark, data_root):
    base = cleaning.clean_customer_base(sources.customers(spark, f"{data_root}/sf0.01"))
    t = topics.churn_reason_topics(base, k=6)
    expected = topics.reason_tokens(base).count()
    assert t.count() == expected
    assert t.select("topic").distinct().count() <= 7


def test_generated_usage_distribution(spark, data_root):
    customers = sources.customers(spark, f"{data_root}/sf0.01")
    n = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    rows = generate.generate_usage(customers, AS_OF).withColumn("days", F.datediff(F.lit(AS_OF), "activity_date")).toPandas()
    assert len(rows) == rows.activity_id.nunique() == 3 * n

    def rounded(top, share=1.0):
        # Values 0..top of a rounded uniform draw, both ends half as likely, drawn with a probability of ``share``.
        chance = {k: share / top / (2 if k in (0, top) else 1) for k in range(top + 1)}
        chance[0] += 1 - share
        return chance

    expected = {
        "days": {k: 1 / 90 for k in range(90)},
        "calls_made": rounded(200),
        "data_used_gb": {k / 100: p for k, p in rounded(5000).items()},
        "sms_sent": rounded(500),
        "support_tickets": rounded(5, 0.10),
        "payment_delay_days": rounded(30, 0.15),
        "complaints_filed": rounded(3, 0.05),
    }
    for name, chance in expected.items():
        values = rows[name].astype(float)
        assert values.min() >= min(chance) and values.max() <= max(chance), name
        mean = sum(k * p for k, p in chance.items())
        error = (sum(k * k * p for k, p in chance.items()) - mean**2) ** 0.5 / (3 * n) ** 0.5
        assert abs(values.mean() - mean) <= 5 * error, name
        if chance[0] > 0.5:
            share = 1 - chance[0]
            assert abs((values > 0).mean() - share) <= 5 * (share * (1 - share) / (3 * n)) ** 0.5, name


def test_generated_usage_of_a_customer_ignores_the_others(spark):
    def values(ids):
        made = generate.generate_usage(spark.createDataFrame([(i,) for i in ids], "customer_id string"), AS_OF)
        return sorted(tuple(r)[1:] for r in made.collect())

    everyone = values(["a", "CUST000000002", "c", None, "c"])
    assert len(everyone) == len(set(everyone)) == 9
    assert values(["CUST000000002", "c"]) == [r for r in everyone if r[0] != "a"]


def test_generated_usage_ignores_partitioning(spark, data_root):
    customers = sources.customers(spark, f"{data_root}/sf0.001")
    a = generate.generate_usage(customers.repartition(1), AS_OF)
    b = generate.generate_usage(customers.repartition(7), AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_generated_customers_distribution_and_determinism(spark):
    a = generate.generate_customers(spark, AS_OF, n=20000, partitions=3)
    b = generate.generate_customers(spark, AS_OF, n=20000, partitions=11)
    assert a.exceptAll(b).count() == 0
    full = generate.assign_churn_details(a)
    s = full.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("customer_id").alias("ids"),
        F.avg(F.col("churned").cast("double")).alias("churn"),
        F.avg("age").alias("age"),
        F.avg("tenure_months").alias("tenure"),
        F.avg("monthly_charges").alias("charge"),
        F.avg(F.col("married").cast("double")).alias("married"),
        F.sum(F.when(F.col("churned") & F.col("churn_date").isNull(), 1).otherwise(0)).alias("missing_dates"),
        F.sum(F.when(~F.col("churned") & F.col("churn_reason").isNotNull(), 1).otherwise(0)).alias("stray_reasons"),
        F.min("age"), F.max("age"), F.min("monthly_charges"), F.max("monthly_charges"),
    ).collect()[0]
    assert s.n == s.ids == 20000
    for key, expected in {"churn": 0.265, "age": 43, "tenure": 36, "charge": 70, "married": 0.6}.items():
        assert abs(float(s[key]) - expected) <= 0.015 * expected, key
    assert s.missing_dates == 0 and s.stray_reasons == 0
    assert 18 <= s[9] and s[10] <= 68 and float(s[11]) >= 20 and float(s[12]) <= 120
    reasons = {r[0] for r in full.where("churned").select("churn_reason").distinct().collect()}
    assert reasons == set(generate.CHURN_REASONS)
    ids = [r.customer_id for r in a.orderBy("customer_id").limit(2).collect()]
    assert ids == ["CUST000000001", "CUST000000002"]


def test_topic_summary_accounts_for_every_customer(spark, data_root):
    base = cleaning.clean_customer_base(sources.customers(spark, f"{data_root}/sf0.01"))
    assigned = topics.churn_reason_topics(base, k=5)
    summary = topics.topic_summary(assigned).collect()
    assert sum(r.customers for r in summary) == assigned.count()
    assert abs(sum(float(r.share_percent) for r in summary) - 100) < 0.05
    assert [r.customers for r in summary] == sorted((r.customers for r in summary), reverse=True)


def test_segments_are_nearest_centres(spark, data_root):
    import numpy as np
    from pyspark.ml.functions import vector_to_array

    _, _, feats = _features(spark, f"{data_root}/sf0.001")
    model = models.fit_segments(feats, k=4)
    centres = np.array(model.stages[-1].clusterCenters())
    scaled = model.transform(models._log_features(feats)).select(
        "customer_id", vector_to_array("features").alias("x")
    )
    vectors = {r.customer_id: np.array(r.x) for r in scaled.collect()}
    assigned = {r.customer_id: r.segment for r in models.customer_segments(feats, k=4).collect()}
    assert set(assigned) == set(vectors)
    for cid, x in vectors.items():
        distances = ((centres - x) ** 2).sum(axis=1)
        assert distances[assigned[cid]] <= distances.min() + 1e-9, cid


def test_saved_churn_model_scores_the_same(spark, data_root, scratch_dir):
    from pyspark.ml import PipelineModel

    _, _, feats = _features(spark, f"{data_root}/sf0.001")
    model = models.fit_churn_model(feats)
    model.write().overwrite().save(f"{scratch_dir}/model")
    again = PipelineModel.load(f"{scratch_dir}/model")
    a = models.churn_probability_scores(feats, model)
    b = models.churn_probability_scores(feats, again)
    assert a.exceptAll(b).count() == 0 and a.count() == feats.count()
