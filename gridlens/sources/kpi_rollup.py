"""A stored monthly rollup of the readings, to which deliveries of new readings are added.

Each call of ``add`` takes the deliveries that the rollup doesn't hold yet and
writes their totals per building and month to a part of their own. A part counts
once its deliveries are listed in ``commits``, one small file written last, so
an interrupted call changes nothing. Totals of all parts add up to those of all
readings, in whatever order and pieces these arrive; readings delivered late
simply add to a month that is already there. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.kpis import merged_totals, reading_totals

COMMITS = "delivery string, part string"
KEYS = ("building_id", "year", "month")
_TOTALS = (
    "building_id bigint, year int, month int, readings bigint, energy_kwh decimal(38,3), "
    "demand_readings bigint, demand_sum_kw decimal(38,3), max_demand_kw decimal(10,3), part string"
)


def create(spark: SparkSession, path: str) -> None:
    """Start an empty rollup at ``path``, where nothing may exist yet."""
    spark.createDataFrame([], COMMITS).write.parquet(f"{path}/commits")
    spark.createDataFrame([], _TOTALS).write.partitionBy("part").parquet(f"{path}/parts")


def load_month() -> Column:
    """The delivery of a reading when readings are delivered by calendar month of their load time; '' if that is missing."""
    return F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit(""))


def add(spark: SparkSession, path: str, readings: DataFrame, delivery: Column | None = None) -> list[str]:
    """Add the readings of every delivery that isn't in the rollup yet; returns the names of those added.

    ``delivery`` names each reading's delivery, by default its ``load_month``. A
    delivery counts once, however often it is handed in, so it must be complete.
    Of those already added only load times are read. Readings without a building
    are left out.
    """
    known = {row.delivery for row in spark.read.schema(COMMITS).parquet(f"{path}/commits").select("delivery").distinct().collect()}
    named = readings.withColumn("_delivery", load_month() if delivery is None else delivery)
    spans = named.groupBy("_delivery").agg(F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count_if(F.col("created_at").isNull()).alias("timeless"))
    new = [row for row in spans.collect() if row["_delivery"] not in known]
    names = sorted(row["_delivery"] for row in new)
    if not new:
        return names
    times = [t for row in new for t in (row["first"], row["last"]) if t is not None]
    loaded = F.col("created_at").between(F.lit(min(times)).cast("timestamp_ntz"), F.lit(max(times)).cast("timestamp_ntz")) if times else F.lit(False)
    if any(row["timeless"] for row in new):
        loaded = loaded | F.col("created_at").isNull()
    part = uuid.uuid4().hex
    added = named.where(loaded & F.col("_delivery").isin(names) & F.col("building_id").isNotNull())
    months = added.withColumns({"year": F.year("timestamp"), "month": F.month("timestamp")})
    reading_totals(months, *KEYS).write.parquet(f"{path}/parts/part={part}")
    spark.createDataFrame([(name, part) for name in names], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return names


def read(spark: SparkSession, path: str) -> DataFrame:
    """One row per building and calendar month: exact totals of all readings delivered so far."""
    parts = spark.read.schema(COMMITS).parquet(f"{path}/commits").select("part").distinct()
    stored = spark.read.schema(_TOTALS).parquet(f"{path}/parts")
    return merged_totals(stored.join(F.broadcast(parts), "part", "left_semi"), *KEYS)


KPI_ROLLUP_SQL = """
SELECT building_id, CAST(YEAR(timestamp) AS INTEGER) AS year, CAST(MONTH(timestamp) AS INTEGER) AS month, COUNT(*) AS readings,
       CAST(SUM(energy_kwh) AS DECIMAL(38, 3)) AS energy_kwh, COUNT(demand_kw) AS demand_readings,
       CAST(SUM(demand_kw) AS DECIMAL(38, 3)) AS demand_sum_kw, MAX(demand_kw) AS max_demand_kw
FROM energy_readings WHERE building_id IS NOT NULL GROUP BY 1, 2, 3
"""
