"""Profiling and integrity queries over a portfolio folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.operators import cleaning, consumption, quality
from gridlens.sources.tables import Portfolio


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_row_counts(Portfolio(spark, data_dir).tables())


def orphaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return quality.orphaned_readings(p.energy_readings, p.buildings)


def reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_coverage(Portfolio(spark, data_dir).energy_readings)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_overview(Portfolio(spark, data_dir).energy_readings)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_values(Portfolio(spark, data_dir).energy_readings)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(Portfolio(spark, data_dir).energy_readings)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe_numeric(Portfolio(spark, data_dir).energy_readings)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe_numeric(Portfolio(spark, data_dir).energy_readings, exact=False)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.iqr_outliers(Portfolio(spark, data_dir).energy_readings)


def iqr_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.iqr_outliers(Portfolio(spark, data_dir).energy_readings, exact=False)


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_flag_counts(Portfolio(spark, data_dir).energy_readings)


def energy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.energy_histogram(Portfolio(spark, data_dir).energy_readings)


def exploration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exploration_summary(Portfolio(spark, data_dir).energy_readings)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(Portfolio(spark, data_dir).tables())


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per table, orphaned readings and the readings' coverage as ``check_name, value`` text rows."""
    p = Portfolio(spark, data_dir)
    counts = quality.table_row_counts(p.tables()).select(
        F.concat(F.lit("row_count:"), "table_name").alias("check_name"), F.col("row_count").cast("string").alias("value")
    )
    orphans = quality.orphaned_readings(p.energy_readings, p.buildings).select(
        F.lit("orphaned_readings").alias("check_name"), F.col("orphaned_readings").cast("string").alias("value")
    )
    coverage = quality.reading_coverage(p.energy_readings)
    listing = F.array(
        F.struct(F.lit("first_reading").alias("check_name"), F.date_format("first_reading", "yyyy-MM-dd HH:mm:ss").alias("value")),
        F.struct(F.lit("last_reading").alias("check_name"), F.date_format("last_reading", "yyyy-MM-dd HH:mm:ss").alias("value")),
        F.struct(F.lit("total_buildings").alias("check_name"), F.col("total_buildings").cast("string").alias("value")),
        F.struct(F.lit("total_readings").alias("check_name"), F.col("total_readings").cast("string").alias("value")),
    )
    return counts.unionByName(orphans).unionByName(coverage.select(F.inline(listing)))


INTEGRITY_REPORT_SQL = (
    "\nUNION ALL\n".join(f"SELECT 'row_count:{t}' AS check_name, CAST(COUNT(*) AS VARCHAR) AS value FROM {t}" for t in schemas.TABLES)
    + "\nUNION ALL\nSELECT 'orphaned_readings', CAST(COUNT(*) AS VARCHAR) FROM energy_readings r WHERE r.building_id IS NULL "
    "OR NOT EXISTS (SELECT 1 FROM buildings b WHERE b.building_id = r.building_id)"
    "\nUNION ALL\nSELECT 'first_reading', STRFTIME(MIN(timestamp), '%Y-%m-%d %H:%M:%S') FROM energy_readings"
    "\nUNION ALL\nSELECT 'last_reading', STRFTIME(MAX(timestamp), '%Y-%m-%d %H:%M:%S') FROM energy_readings"
    "\nUNION ALL\nSELECT 'total_buildings', CAST(COUNT(DISTINCT building_id) AS VARCHAR) FROM energy_readings"
    "\nUNION ALL\nSELECT 'total_readings', CAST(COUNT(*) AS VARCHAR) FROM energy_readings"
)

EXPLORATION_SUMMARY_SQL = f"""
WITH c AS (SELECT COUNT(DISTINCT building_id) AS total_buildings, COUNT(*) AS total_readings FROM energy_readings),
p AS ({consumption.PEAK_HOUR_SQL}),
t AS ({consumption.TEMPERATURE_CORRELATION_SQL})
SELECT c.total_buildings, c.total_readings, p.hour AS peak_hour, p.mean_kwh AS peak_hour_mean_kwh,
       t.correlation AS energy_temperature_correlation
FROM c CROSS JOIN t LEFT JOIN p ON TRUE
"""


def meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interruption of a building's metering."""
    p = Portfolio(spark, data_dir)
    return cleaning.meter_gaps(p.energy_readings, p.buildings)
