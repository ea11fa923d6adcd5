"""Consumption and efficiency-KPI queries over a portfolio folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import billing, consumption, kpis
from gridlens.session import workspace
from gridlens.sources import tables
from gridlens.sources.tables import Portfolio


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption.top_consumers(Portfolio(spark, data_dir).energy_readings)


def building_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption.building_stats(Portfolio(spark, data_dir).energy_readings)


def temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption.temperature_correlation(Portfolio(spark, data_dir).energy_readings)


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption.hourly_profile(Portfolio(spark, data_dir).energy_readings)


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption.peak_hour(consumption.hourly_profile(Portfolio(spark, data_dir).energy_readings))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption.weekday_profile(Portfolio(spark, data_dir).energy_readings)


def energy_by_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return consumption.energy_by_building_type(p.energy_readings, p.buildings)


def occupancy_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return consumption.occupancy_energy(p.energy_readings, p.buildings)


def monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return consumption.monthly_consumption(p.energy_readings, p.buildings)


def top_building_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return consumption.top_building_trends(consumption.monthly_consumption(p.energy_readings, p.buildings))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption.latest_readings(Portfolio(spark, data_dir).energy_readings)


def load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return kpis.load_factor(p.energy_readings, p.buildings)


def building_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return kpis.building_peak_demand(p.energy_readings, p.buildings)


def energy_use_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return kpis.energy_use_intensity(p.energy_readings, p.buildings)


def _kpi_inputs(p: Portfolio) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four KPIs from one pass over the readings, whose totals (one row per building) are stored first."""
    path = workspace(p.spark, "building-totals")
    kpis.reading_totals(p.energy_readings).write.parquet(path)
    return kpi_inputs_of(p.spark.read.parquet(path), p.buildings, p.peak_demand)


def kpi_inputs_of(totals: DataFrame, buildings: DataFrame, peaks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        kpis.load_factor_of(totals, buildings),
        kpis.energy_use_intensity_of(totals, buildings),
        kpis.building_peak_demand_of(totals, buildings),
        billing.demand_share_of(totals, peaks, buildings),
    )


def composite_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.composite_ranking(*_kpi_inputs(Portfolio(spark, data_dir)))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lf, eui, peak, share = _kpi_inputs(Portfolio(spark, data_dir))
    return kpis.kpi_summary(eui, peak, lf, share)


def readings_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of buildings 1 and 2 from 2024-01-01 on, in time order."""
    return tables.readings_slice(Portfolio(spark, data_dir).energy_readings, [1, 2], start="2024-01-01 00:00:00")


def sample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.sample_readings(Portfolio(spark, data_dir).energy_readings)


def building_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.building_directory(Portfolio(spark, data_dir).buildings)
