"""Billing queries over a portfolio folder, at the default flat tariff."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import anomalies, billing, reports
from gridlens.sources.tables import Portfolio


def monthly_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.monthly_peaks(Portfolio(spark, data_dir).peak_demand)


def monthly_demand_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.monthly_demand_charges(Portfolio(spark, data_dir).peak_demand)


def annual_demand_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return billing.annual_demand_charges(p.peak_demand, p.buildings)


def demand_charge_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return billing.demand_charge_yoy(p.peak_demand, p.buildings)


def annual_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return billing.annual_energy_cost(p.energy_readings, p.buildings)


def annual_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return billing.annual_bill(p.energy_readings, p.peak_demand, p.buildings)


def demand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return billing.demand_share(p.energy_readings, p.peak_demand, p.buildings)


def demand_share_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return billing.demand_share_all_time(p.energy_readings, p.peak_demand, p.buildings)


def top_peak_events(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return billing.top_peak_events(p.peak_demand, p.buildings)


def waste_events(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return anomalies.waste_events(p.anomalies, p.buildings)


def waste_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return anomalies.waste_projection(p.anomalies, p.buildings)


def anomaly_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return anomalies.anomaly_overlay(p.energy_readings, p.anomalies)


def executive_summary(spark: SparkSession, data_dir: str, as_of: datetime.datetime | None = None) -> DataFrame:
    """Headline metrics; the generation time is the run time unless ``as_of`` is given."""
    p = Portfolio(spark, data_dir)
    stamp = as_of or datetime.datetime.now().replace(microsecond=0)
    return reports.executive_summary(p.buildings, p.energy_readings, p.anomalies, p.peak_demand, p.energy_forecasts, stamp)
