"""Scoring readings as they arrive with detectors that were fitted on history and stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions.quantiles import exact_quantiles
from gridlens.operators.anomalies import calendar_features, feature_statistics, standardize_features
from gridlens.operators.isolation_forest import apply_isolation_forests, fit_isolation_forests

COLUMNS = ("reading_id", "building_id", "timestamp", "energy_kwh", "score", "anomaly")


def fit_detectors(history: DataFrame, path: str, contamination: float = 0.01, seed: int = 42) -> None:
    """Fit each building's detector and store it at ``path``: ``statistics``, ``forests`` and ``thresholds``.

    A building needs two readings with all features. Its threshold is the
    ``1 - contamination`` quantile of the scores of its history.
    """
    spark = history.sparkSession
    features = calendar_features(history)
    feature_statistics(features).write.parquet(f"{path}/statistics")
    z = standardize_features(features, spark.read.parquet(f"{path}/statistics"))
    fit_isolation_forests(z, seed=seed).where("sample_size >= 2").write.parquet(f"{path}/forests")
    apply_isolation_forests(z, spark.read.parquet(f"{path}/forests")).select("building_id", "score").write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores").where("score IS NOT NULL AND NOT isnan(score)")
    exact_quantiles(scores, "score", [1.0 - contamination], ["building_id"]).selectExpr("building_id", "q0 AS threshold").write.parquet(f"{path}/thresholds")


def score_readings(readings: DataFrame, path: str) -> DataFrame:
    """``score`` and ``anomaly`` (-1 above the stored threshold, else 1) of each reading that has a building.

    Both are NULL where a feature is missing or the building has no detector.
    """
    spark = readings.sparkSession
    statistics, forests, thresholds = (spark.read.parquet(f"{path}/{name}") for name in ("statistics", "forests", "thresholds"))
    z = standardize_features(calendar_features(readings), statistics)
    scores = apply_isolation_forests(z, forests).join(thresholds, "building_id").select(
        "reading_id", "score", F.when(F.col("score") > F.col("threshold"), -1).when(F.col("score").isNotNull(), 1).alias("anomaly")
    )
    return readings.where("building_id IS NOT NULL").join(scores, "reading_id", "left").select(*COLUMNS)


def start_alerts(stream: DataFrame, detectors: str, target: str, checkpoint: str) -> StreamingQuery:
    """Score all readings waiting in a stream; writes ``scores`` and, of flagged ones, ``alerts`` under ``target``.

    Each batch has its own folder, which a repeated batch overwrites, so a stop
    and restart neither loses nor repeats a reading.
    """

    def score(batch: DataFrame, batch_id: int) -> None:
        spark, place = batch.sparkSession, f"{target}/scores/batch={batch_id}"
        score_readings(batch, detectors).write.mode("overwrite").parquet(place)
        spark.read.parquet(place).where("anomaly = -1").write.mode("overwrite").parquet(f"{target}/alerts/batch={batch_id}")

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score).trigger(availableNow=True).start()


def scored_readings(spark: SparkSession, target: str) -> DataFrame:
    """All readings scored so far."""
    return spark.read.parquet(f"{target}/scores").select(*COLUMNS)
