"""Owner-band estimation: learn the owners band from reviews, players, price and tags.

A random forest (Spark ML, trained on the executors) is fit on the apps of the current catalog
whose owners label is one of the fourteen bands, then applied to apps whose label is missing or
invalid (``unknown``, ``0..20,000``, trailing spaces). Features are numeric columns on a log
scale plus hashed tag indicators, so the feature width is fixed whatever the tag vocabulary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import catalog
from sluice.functions.numbers import int_from_text
from sluice.plans.common import band_index, catalog_of_run
from sluice.session import shared_dir

TAG_FEATURES = 64
OWNER_INPUTS = ["owners", "positive", "negative", "average_forever", "median_forever", "price", "discount", "tags"]
NUMERIC = ["l_positive", "l_negative", "l_ccu", "l_avg", "l_median", "price_c", "discount_p", "pos_share", "n_tags", "l_weight"]


def _log(c: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def owner_features(apps: DataFrame) -> DataFrame:
    """Numeric features and the tag-key array of each app, plus ``label`` (band index or null)."""
    pos = F.coalesce(F.col("positive"), F.lit(0)).cast("double")
    neg = F.coalesce(F.col("negative"), F.lit(0)).cast("double")
    keys = F.coalesce(F.map_keys("tags"), F.array().cast("array<string>"))
    weight = F.aggregate(F.coalesce(F.map_values("tags"), F.array().cast("array<bigint>")), F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    return apps.select(
        "appid", "owners",
        band_index("owners").cast("double").alias("label"),
        _log("positive").alias("l_positive"), _log("negative").alias("l_negative"), _log("ccu").alias("l_ccu"),
        _log("average_forever").alias("l_avg"), _log("median_forever").alias("l_median"),
        F.coalesce(int_from_text("price"), F.lit(-1)).cast("double").alias("price_c"),
        F.coalesce(int_from_text("discount"), F.lit(-1)).cast("double").alias("discount_p"),
        F.when(pos + neg > 0, pos / (pos + neg)).otherwise(F.lit(-1.0)).alias("pos_share"),
        F.size(keys).cast("double").alias("n_tags"),
        F.log1p(weight.cast("double")).alias("l_weight"),
        keys.alias("tag_keys"),
    )


def owner_pipeline(seed: int = 42) -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="tag_keys", outputCol="tag_vec", numFeatures=TAG_FEATURES, binary=True),
        VectorAssembler(inputCols=[*NUMERIC, "tag_vec"], outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=40, maxDepth=8, seed=seed),
    ])


def _band_label(idx: Column) -> Column:
    return F.element_at(F.array(*[F.lit(b) for b in catalog.OWNER_BANDS]), idx.cast("int") + 1)


def _stored_features(spark: SparkSession, folder: str, run_date) -> DataFrame:
    """Features of the current catalog, stored once: every pass of a fit reads them again."""
    shared_dir(spark)
    return owner_features(catalog_of_run(spark, folder, run_date, OWNER_INPUTS)).checkpoint()


def owners_band_estimator(spark: SparkSession, folder: str, run_date=None, seed: int = 42) -> DataFrame:
    """Apps of the current catalog with an invalid or missing owners label and their estimated band."""
    feats = _stored_features(spark, folder, run_date)
    model = owner_pipeline(seed).fit(feats.where(F.col("label").isNotNull()))
    scored = model.transform(feats.where(F.col("label").isNull()))
    prob = F.array_max(vector_to_array(F.col("probability")))
    return scored.select(
        "appid", "owners",
        F.col("prediction").cast("int").alias("estimated_band"),
        _band_label(F.col("prediction")).alias("estimated_owners"),
        prob.alias("confidence"),
    )


def evaluate_owner_estimator(spark: SparkSession, folder: str, run_date=None, test_share: float = 0.2, seed: int = 42) -> dict:
    """Held-out accuracy of the estimator on labelled apps, beside the majority-band baseline."""
    labelled = _stored_features(spark, folder, run_date).where(F.col("label").isNotNull())
    train, test = labelled.randomSplit([1 - test_share, test_share], seed)
    pred = owner_pipeline(seed).fit(train).transform(test)
    acc = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy").evaluate(pred)
    near = pred.select(F.avg((F.abs(F.col("prediction") - F.col("label")) <= 1).cast("double"))).first()[0]
    top = train.groupBy("label").count().orderBy(F.col("count").desc()).first()["label"]
    base = test.select(F.avg((F.col("label") == F.lit(top)).cast("double"))).first()[0]
    return {"accuracy": acc, "within_one_band": near, "majority_baseline": base, "test_rows": test.count()}
