"""Headline metrics of the portfolio as ``metric, value`` text rows."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import exact_quotient
from gridlens.operators import billing, consumption, forecasting, kpis


def executive_summary(
    buildings: DataFrame,
    readings: DataFrame,
    incidents: DataFrame,
    peaks: DataFrame,
    forecasts: DataFrame,
    as_of: datetime.datetime,
) -> DataFrame:
    """Eight metrics computed from the tables; every value is a one-row aggregate."""
    counts = (
        buildings.agg(F.count(F.lit(1)).alias("total_buildings"))
        .crossJoin(readings.agg(F.count(F.lit(1)).alias("total_readings")))
        .crossJoin(incidents.agg(F.count(F.lit(1)).alias("recorded_anomalies")))
    )
    lf = kpis.load_factor(readings, buildings).agg(
        exact_quotient(F.sum("load_factor_percent"), F.count("load_factor_percent")).alias("average_load_factor_percent")
    )
    top = (
        consumption.top_consumers(readings, 1)
        .join(buildings.select("building_id", "building_name"), "building_id", "left")
        .select(F.col("building_name").alias("top_consumer"))
    )
    bill = billing.annual_bill(readings, peaks, buildings)
    latest = bill.agg(F.max("year").alias("_y"))
    bill_sum = bill.join(F.broadcast(latest), bill["year"] == latest["_y"]).agg(
        F.sum("total_annual_bill_eur").cast("decimal(38,2)").alias("annual_bill_eur")
    )
    fc = forecasting.stored_forecast(forecasts).agg(
        F.round(F.sum(F.col("yhat").cast("decimal(38,3)")), 2).cast("decimal(38,2)").alias("forecast_48h_kwh")
    )
    one = counts.crossJoin(lf).crossJoin(bill_sum).crossJoin(fc).join(top, F.lit(True), "left")
    stamp = as_of.strftime("%Y-%m-%d %H:%M:%S")
    metrics = [
        ("total_buildings", F.col("total_buildings")),
        ("total_readings", F.col("total_readings")),
        ("recorded_anomalies", F.col("recorded_anomalies")),
        ("average_load_factor_percent", F.col("average_load_factor_percent")),
        ("top_consumer", F.col("top_consumer")),
        ("annual_bill_eur", F.col("annual_bill_eur")),
        ("forecast_48h_kwh", F.col("forecast_48h_kwh")),
        ("generated_at", F.lit(stamp)),
    ]
    listing = F.array(*[F.struct(F.lit(name).alias("metric"), value.cast("string").alias("value")) for name, value in metrics])
    return one.select(F.inline(listing))
