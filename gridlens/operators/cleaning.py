"""Turning raw meter readings into a clean table, and finding where metering was interrupted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Temperature that a failed sensor reports.
SENSOR_FAULT = "-99.99"
INTERVAL_SECONDS = 900


def mark_readings(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Every reading with its ``status``: ``quarantined``, ``superseded`` or ``kept``.

    Readings of no known building are quarantined. Rows of one building, time
    and source are one measurement sent again: the latest ``created_at`` stays
    (a missing one is oldest), then the largest ``reading_id``.
    """
    known = buildings.select("building_id").distinct().withColumn("_known", F.lit(True))
    marked = readings.join(known, "building_id", "left")
    # A reading of no known building is a group of its own, so that many of them never meet in one task.
    own = F.when(F.col("_known").isNull(), F.col("reading_id"))
    same = Window.partitionBy("building_id", "timestamp", "source", own).orderBy(F.desc_nulls_last("created_at"), F.desc("reading_id"))
    status = (
        F.when(F.col("_known").isNull(), F.lit("quarantined"))
        .when(F.row_number().over(same) == 1, F.lit("kept"))
        .otherwise(F.lit("superseded"))
    )
    return marked.withColumn("status", status).select(*readings.columns, "status")


def repair_values(readings: DataFrame) -> DataFrame:
    """Impossible values become NULL (negative energy or demand, the sensor-fault temperature); flags are trimmed and in lower case."""
    fixed = {
        "energy_kwh": F.when(F.col("energy_kwh") >= 0, F.col("energy_kwh")),
        "demand_kw": F.when(F.col("demand_kw") >= 0, F.col("demand_kw")),
        "temperature_celsius": F.when(F.col("temperature_celsius") != F.lit(SENSOR_FAULT).cast("decimal(5,2)"), F.col("temperature_celsius")),
        "quality_flag": F.lower(F.trim("quality_flag")),
    }
    return readings.withColumns(fixed)


def clean_readings(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """One repaired row per measurement of a known building."""
    return repair_values(mark_readings(readings, buildings).where("status = 'kept'").drop("status"))


CLEAN_READINGS_SQL = """
SELECT reading_id, building_id, timestamp,
       CASE WHEN energy_kwh < 0 THEN NULL ELSE energy_kwh END AS energy_kwh,
       CASE WHEN demand_kw < 0 THEN NULL ELSE demand_kw END AS demand_kw,
       CASE WHEN temperature_celsius = -99.99 THEN NULL ELSE temperature_celsius END AS temperature_celsius,
       humidity_percent, is_peak_flag, LOWER(TRIM(quality_flag, ' ')) AS quality_flag, source, created_at
FROM energy_readings WHERE building_id IN (SELECT building_id FROM buildings)
QUALIFY ROW_NUMBER() OVER (PARTITION BY building_id, timestamp, source
                           ORDER BY created_at DESC NULLS LAST, reading_id DESC) = 1
"""


def meter_gaps(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Each unbroken run of quarter-hours without any reading, between a building's first and last.

    A reading covers the quarter-hour nearest to its time. Covered
    quarter-hours are made distinct before the window orders them, so repeats
    and sub-meters add no rows to it.
    """
    known = readings.join(buildings.select("building_id").distinct(), "building_id", "left_semi")
    seconds = F.unix_micros(F.col("timestamp").cast("timestamp")) / F.lit(1_000_000 * INTERVAL_SECONDS)
    covered = known.select("building_id", F.floor(seconds + F.lit(0.5)).alias("slot")).distinct()
    following = F.lead("slot").over(Window.partitionBy("building_id").orderBy("slot"))

    def begins(slot):
        return F.timestamp_seconds(slot * F.lit(INTERVAL_SECONDS)).cast("timestamp_ntz")

    return covered.withColumn("next", following).where("next > slot + 1").select(
        "building_id",
        begins(F.col("slot") + 1).alias("gap_start"),
        begins(F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("slot") - 1).alias("missing_intervals"),
    )


METER_GAPS_SQL = """
WITH c AS (SELECT DISTINCT building_id, TIME_BUCKET(INTERVAL 15 MINUTE, timestamp + INTERVAL 450 SECOND) AS slot
           FROM energy_readings WHERE building_id IN (SELECT building_id FROM buildings)),
n AS (SELECT *, LEAD(slot) OVER (PARTITION BY building_id ORDER BY slot) AS following FROM c)
SELECT building_id, slot + INTERVAL 15 MINUTE AS gap_start, following - INTERVAL 15 MINUTE AS gap_end,
       CAST(DATE_DIFF('minute', slot, following) / 15 - 1 AS BIGINT) AS missing_intervals
FROM n WHERE following > slot + INTERVAL 15 MINUTE
"""
