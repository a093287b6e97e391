"""Churn reason topics: free-text reasons and long agent notes grouped by LDA.

Every churned customer's whole reason text is tokenised on the executors
(lower-cased runs of letters), stop words are removed, terms are counted in
hashed slots, and Spark MLlib's online LDA finds ``k`` topics. Each customer gets its most probable topic; each topic
is labelled by its top terms.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERM_SLOTS = 1 << 16
NO_TOPIC = "(no topic)"

NO_REASON_LABELS = ("Not Applicable", "Not applicable")


def reason_tokens(base: DataFrame) -> DataFrame:
    """Churned customers with a real reason, and the reason's word tokens (whole text)."""
    churned = base.where(
        (F.col("churned") == F.lit(True))
        & F.col("churn_reason").isNotNull()
        & ~F.col("churn_reason").isin(*NO_REASON_LABELS)
    )
    words = F.regexp_extract_all(F.lower(F.col("churn_reason")), F.lit(r"(\p{L}+)"), 1)
    return churned.select("customer_id", "churn_reason", words.alias("words"))


def churn_reason_topics(base: DataFrame, k: int = 8, top_terms: int = 4, seed: int = 42) -> DataFrame:
    """``customer_id, churn_reason, topic, topic_terms, topic_weight`` for every churned customer
    with a reason.

    Terms are hashed into a fixed number of slots, so none is left out however
    many there are; a slot is named by its most frequent term. A reason
    without any term (only stop words or signs) gets topic -1, ``NO_TOPIC``.
    """
    tokens = StopWordsRemover(inputCol="words", outputCol="terms").transform(reason_tokens(base))
    slots = F.transform("terms", lambda t: F.pmod(F.xxhash64(t), F.lit(TERM_SLOTS)).cast("string"))
    tokens = tokens.select("customer_id", "churn_reason", "terms", slots.alias("slots")).checkpoint()
    without = tokens.where(F.size("terms") == 0).select(
        "customer_id", "churn_reason", F.lit(-1).alias("topic"), F.lit(NO_TOPIC).alias("topic_terms"), F.lit(0.0).alias("topic_weight")
    )
    tokens = tokens.where(F.size("terms") > 0)
    if tokens.isEmpty():
        return without
    vectorizer = CountVectorizer(inputCol="slots", outputCol="counts", minDF=1.0, vocabSize=TERM_SLOTS).fit(tokens)
    counted = vectorizer.transform(tokens)
    # Every iteration reads all reasons.
    lda = LDA(
        k=k, maxIter=20, seed=seed, optimizer="online", subsamplingRate=1.0, featuresCol="counts", topicDistributionCol="mix"
    )
    model = lda.fit(counted)
    named = (
        tokens.select(F.explode(F.arrays_zip("slots", "terms")).alias("t"))
        .groupBy("t.slots", "t.terms")
        .count()
        .groupBy("slots")
        .agg(F.max_by("terms", F.struct("count", "terms")).alias("term"))
    )
    tops = [
        (row["topic"], rank, vectorizer.vocabulary[i])
        for row in model.describeTopics(top_terms).collect()
        for rank, i in enumerate(row["termIndices"])
    ]
    topics = (
        base.sparkSession.createDataFrame(tops, "topic int, rank int, slots string")
        .join(named, "slots")
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("terms"))
        .select("topic", F.array_join("terms.term", " ").alias("topic_terms"))
    )
    mix = vector_to_array("mix")
    assigned = model.transform(counted).select(
        "customer_id",
        "churn_reason",
        (F.array_position(mix, F.array_max(mix)) - 1).cast("int").alias("topic"),
        F.array_max(mix).alias("topic_weight"),
    )
    # One row per topic.
    return (
        assigned.join(F.broadcast(topics), "topic")
        .select("customer_id", "churn_reason", "topic", "topic_terms", "topic_weight")
        .union(without)
    )


def topic_summary(assigned: DataFrame) -> DataFrame:
    """Per topic: its terms, customers and share of all customers with a reason, largest first."""
    from churnscope.functions import pct

    per = assigned.groupBy("topic", "topic_terms").agg(F.count(F.lit(1)).alias("customers"))
    total = assigned.agg(F.count(F.lit(1))).scalar()
    return per.select(
        "topic", "topic_terms", "customers", pct(F.col("customers"), total).alias("share_percent")
    ).orderBy(F.col("customers").desc(), "topic")
