"""Text analysis of reviews: the words that set one game's reviews apart from those of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.plans.sqlparts import LATEST_RUN
from sluice.sources.tables import read_table, resolve_run

TOP = 10


def key_terms(reviews: DataFrame, group: str = "appid", top: int = TOP) -> DataFrame:
    """The ``top`` most distinctive words of each group: ``rank``, ``word``, ``occurrences`` and ``score``.

    Words are runs of letters and combining marks, lower-cased. A word's score is how often the
    group has it, times the logarithm of all groups over the groups that have it; a word that all
    groups have scores 0. Ties go by word. Null texts have no words; repeated texts all count.
    """
    words = reviews.select(group, F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))).alias("word"))
    counts = words.where("word IS NOT NULL").groupBy(group, "word").agg(F.count(F.lit(1)).alias("occurrences"))
    # all three uses read "occurrences", so that Spark finds the words and shuffles their counts once and not three times
    spread = counts.groupBy("word").agg(F.count_if(F.col("occurrences") > 0).alias("having"))
    groups = counts.groupBy(group).agg(F.sum("occurrences").alias("words")).where("words > 0").agg(F.count(F.lit(1)).alias("groups"))
    scored = counts.join(spread, "word").crossJoin(F.broadcast(groups)).withColumn(
        "score", F.col("occurrences") * F.ln(F.col("groups") / F.col("having")))
    order = Window.partitionBy(group).orderBy(F.round("score", 6).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(group, "rank", "word", "occurrences", "score")


def review_key_terms(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """The key terms of each app's reviews, for which ``documents`` stand in, dealt to a run's apps in turn."""
    snapshots = read_table(spark, folder, "app_snapshots")
    run = resolve_run(snapshots, run_date)
    ids = snapshots.where((F.col("run_date") == F.lit(run)) & F.col("appid").isNotNull()).select("appid").distinct()
    apps = ids.withColumn("place", F.row_number().over(Window.orderBy("appid")) - 1)  # one number for each app of the catalog
    n = F.broadcast(ids.agg(F.count(F.lit(1)).alias("n")))
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    placed = documents.crossJoin(n).select(F.expr("try_mod(doc_id, n)").alias("place"), "text").where("place >= 0")
    # the place stands for its app until the terms are found: only they are joined, not the texts
    return key_terms(placed, "place").join(apps, "place").select("appid", "rank", "word", "occurrences", "score")


# ---- reference SQL (DuckDB) --------------------------------------------------------------------

REVIEW_KEY_TERMS_SQL = rf"""
WITH apps AS (SELECT appid, row_number() OVER (ORDER BY appid) - 1 AS place
              FROM (SELECT DISTINCT appid FROM app_snapshots WHERE run_date = {LATEST_RUN} AND appid IS NOT NULL)),
words AS (SELECT appid, unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{M}}]+')) AS word
          FROM documents JOIN apps ON doc_id % (SELECT count(*) FROM apps) = place),
counts AS (SELECT appid, word, count(*)::BIGINT AS occurrences FROM words GROUP BY ALL),
scored AS (SELECT *, occurrences * ln((SELECT count(DISTINCT appid) FROM counts) / count(*) OVER (PARTITION BY word)) AS score FROM counts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY appid ORDER BY round(score, 6) DESC, word)::INT AS rank FROM scored)
SELECT appid, rank, word, occurrences, score FROM ranked WHERE rank <= {TOP}
"""
