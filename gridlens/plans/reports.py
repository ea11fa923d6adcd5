"""Report jobs: compute a family of tables, publish each to its own folder, return the headline table.

Every table is written under one output folder (by default a fresh folder
under the session's checkpoint root) and the returned frame is read back from
what was written. Tables are independent Spark jobs over the same lazily
read inputs; the shared per-building aggregates are small, so recomputing
them per table costs less than caching the large readings table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import anomalies, billing, consumption, forecasting, kpis, quality, reports
from gridlens.session import workspace
from gridlens.sources import ingest
from gridlens.sources.tables import Portfolio, table_path


def _publish(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def kpi_analysis_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """All efficiency KPIs, their portfolio summary, monthly consumption and top-building trends; returns the ranking."""
    out = output_dir or workspace(spark, "kpi-report")
    p = Portfolio(spark, data_dir)
    r, b, pk = p.energy_readings, p.buildings, p.peak_demand
    eui = _publish(kpis.energy_use_intensity(r, b), f"{out}/energy_use_intensity")
    peak = _publish(kpis.building_peak_demand(r, b), f"{out}/building_peak_demand")
    lf = _publish(kpis.load_factor(r, b), f"{out}/load_factor")
    share = _publish(billing.demand_share_all_time(r, pk, b), f"{out}/demand_share_all_time")
    ranking = _publish(kpis.composite_ranking(lf, eui, peak, share), f"{out}/composite_ranking")
    _publish(kpis.kpi_summary(eui, peak, lf, share), f"{out}/kpi_summary")
    monthly = _publish(consumption.monthly_consumption(r, b), f"{out}/monthly_consumption")
    _publish(consumption.top_building_trends(monthly), f"{out}/top_building_trends")
    return ranking.orderBy("rank", "building_id")


def readings_profile_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quality and consumption profiles of the whole readings table; returns the one-row summary.

    The outlier bounds reuse the stored quartiles of the descriptive profile.
    """
    out = output_dir or workspace(spark, "readings-profile")
    r = Portfolio(spark, data_dir).energy_readings
    described = _publish(quality.describe_numeric(r), f"{out}/describe_numeric")
    profiles = {
        "missing_values": quality.missing_values(r),
        "duplicate_rows": quality.duplicate_rows(r),
        "iqr_outliers": quality.iqr_outliers(r, quartiles=described),
        "quality_flag_counts": quality.quality_flag_counts(r),
        "energy_histogram": quality.energy_histogram(r),
        "building_stats": consumption.building_stats(r),
        "hourly_profile": consumption.hourly_profile(r),
        "weekday_profile": consumption.weekday_profile(r),
    }
    for name, frame in profiles.items():
        _publish(frame, f"{out}/{name}")
    return _publish(quality.exploration_summary(r), f"{out}/exploration_summary")


REPORT_ORDER = (
    "executive_summary", "load_factor", "top_peak_events", "waste_events", "annual_demand_charges", "annual_bill",
    "stored_forecast", "demand_share",
)


def report_set(p: Portfolio, generated_at: datetime.datetime) -> dict[str, DataFrame]:
    r, b, pk, an, fc = p.energy_readings, p.buildings, p.peak_demand, p.anomalies, p.energy_forecasts
    return {
        "executive_summary": reports.executive_summary(b, r, an, pk, fc, generated_at),
        "load_factor": kpis.load_factor(r, b),
        "top_peak_events": billing.top_peak_events(pk, b),
        "waste_events": anomalies.waste_events(an, b),
        "annual_demand_charges": billing.annual_demand_charges(pk, b),
        "annual_bill": billing.annual_bill(r, pk, b),
        "stored_forecast": forecasting.stored_forecast(fc),
        "demand_share": billing.demand_share(r, pk, b),
    }


def report_workbook_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Publish each non-empty report to ``<out>/<report>`` (``fmt``: parquet, csv or json) and a manifest; returns the manifest.

    Each report is a small aggregate; it is cached while it is counted and
    written, so its inputs are scanned once.
    """
    out = output_dir or workspace(spark, "report-workbook")
    built = report_set(Portfolio(spark, data_dir), datetime.datetime.now().replace(microsecond=0))
    entries = []
    for position, name in enumerate(REPORT_ORDER, start=1):
        frame = built[name].persist()
        rows = frame.count()
        if rows:
            writer = frame.write.mode("overwrite").format(fmt)
            (writer.option("header", "true") if fmt == "csv" else writer).save(f"{out}/{name}")
        frame.unpersist()
        entries.append((name, position, rows, "written" if rows else "skipped_empty"))
    manifest = spark.createDataFrame(entries, "report_name string, position int, row_count bigint, status string")
    return _publish(manifest, f"{out}/manifest").orderBy("position")


def readings_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the folder's readings delivery into a month-partitioned table and read it back.

    The numbers of rows written and rejected are stored beside it in ``report``.
    """
    out = output_dir or workspace(spark, "readings-ingest")
    target = f"{out}/energy_readings"
    report = ingest.ingest_readings(spark, table_path(data_dir, "energy_readings"), target)
    ingest.reports_frame(spark, [report]).write.mode("overwrite").parquet(f"{out}/report")
    return ingest.read_readings_table(spark, target)


def reference_tables_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ingest the seven reference tables; one row per table with the rows written."""
    target = output_dir or workspace(spark, "reference-ingest")
    written = ingest.reports_frame(spark, ingest.ingest_reference_tables(spark, data_dir, target))
    return written.select("table_name", "rows_written").orderBy("table_name")
