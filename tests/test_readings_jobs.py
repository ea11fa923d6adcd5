"""Laws of the cleaning job, flag stability, weather adjustment and alerts on arriving readings."""

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from gridlens.operators import anomalies, cleaning, consumption, forecasting, load_model
from gridlens.plans import jobs
from gridlens.sources.tables import Portfolio
from gridlens.streaming import alerts
from tests.conftest import sf_dir


def test_cleaning_accounts_for_every_row_and_is_stable(spark, scratch):
    p = Portfolio(spark, sf_dir("odd"))
    clean = jobs.run_readings_cleaning(spark, sf_dir("odd"), scratch)
    report = {r.status: r["rows"] for r in spark.read.parquet(f"{scratch}/report").collect()}
    assert sum(report.values()) == p.energy_readings.count()
    assert (report["kept"], report.get("quarantined", 0)) == (clean.count(), spark.read.parquet(f"{scratch}/quarantined").count())
    assert clean.exceptAll(cleaning.clean_readings(clean, p.buildings)).count() == 0


def test_flag_stability_by_hand(spark):
    schema = "reading_id long, building_id long, anomaly int"
    first = spark.createDataFrame([(1, 1, -1), (2, 1, -1), (3, 1, 1), (4, 1, None), (5, 2, 1)], schema)
    second = spark.createDataFrame([(1, 1, 1), (2, 1, -1), (3, 1, -1), (4, 1, None), (5, 2, 1)], schema)
    rows = sorted(tuple(r) for r in anomalies.flag_stability(first, second).collect())
    assert rows == [(1, 3, 2, 1, 0.5), (2, 1, 0, 0, None)]


def test_weather_adjustment_finds_a_planted_effect(spark):
    """A year of made-up readings whose energy is 20 + 0.5 kWh for each degree."""
    times = pd.date_range("2023-01-01", "2024-01-10", freq="3h")
    days = pd.date_range("2023-01-01", "2024-01-10", freq="D")
    warmth = dict(zip(days.date, np.round(10 + 8 * np.random.default_rng(3).standard_normal(len(days)), 2)))
    readings = spark.createDataFrame(
        [(i, 1, str(t), float(20 + 0.5 * warmth[t.date()])) for i, t in enumerate(times)], "reading_id long, building_id long, t string, e double"
    ).select("reading_id", "building_id", F.to_timestamp_ntz("t").alias("timestamp"), F.col("e").cast("decimal(10,3)").alias("energy_kwh"))
    weather = spark.createDataFrame([(i, 1, d, float(t)) for i, (d, t) in enumerate(warmth.items())], "weather_id long, building_id long, weather_date date, temperature_avg double")
    buildings = spark.createDataFrame([(1, "B1")], "building_id long, building_name string")
    effects = load_model.temperature_effects(load_model.fit_load_models(forecasting.readings_with_weather(readings, weather)))
    rows = consumption.weather_normalised(readings, weather, buildings, effects).collect()
    assert abs(rows[0].effect_kwh_per_degree - 0.5) < 0.025
    assert abs(sum(float(r.monthly_kwh) - r.normalised_kwh for r in rows)) < 1e-6


def test_stored_detectors_score_each_reading_alone(spark, scratch):
    readings = Portfolio(spark, sf_dir("sf0.001")).energy_readings
    busiest = readings.where("building_id IS NOT NULL").groupBy("building_id").count().orderBy(F.desc("count")).first()[0]
    history = readings.where((F.col("building_id") == busiest) & (F.col("reading_id") % 10 != 0))
    new = readings.where((F.col("building_id") == busiest) & (F.col("reading_id") % 10 == 0))
    alerts.fit_detectors(history, f"{scratch}/detectors")
    together = {r.reading_id: (r.score, r.anomaly) for r in alerts.score_readings(new, f"{scratch}/detectors").collect()}
    some = {r.reading_id: (r.score, r.anomaly) for r in alerts.score_readings(new.where("reading_id % 20 = 0"), f"{scratch}/detectors").collect()}
    assert len(together) == new.count() and some and all(together[k] == v for k, v in some.items())
    assert all(s is None or 0 < s <= 1 for s, _ in together.values())
    # Made-up reading: ten times the largest energy and demand of the history.
    top = history.agg(F.max("energy_kwh").alias("e"), F.max("demand_kw").alias("d")).first()
    complete = new.dropna(subset=["energy_kwh", "demand_kw", "temperature_celsius", "humidity_percent"]).limit(1)
    wild = complete.withColumn("energy_kwh", F.lit(top.e * 10)).withColumn("demand_kw", F.lit(top.d * 10))
    median = spark.read.parquet(f"{scratch}/detectors/scores").selectExpr("percentile(score, 0.5)").first()[0]
    assert alerts.score_readings(wild, f"{scratch}/detectors").first().score > median


def test_detectors_keep_no_copy_of_the_history(spark, scratch):
    readings = spark.range(40).selectExpr(
        "id AS reading_id", "id % 2 AS building_id", "timestampadd(HOUR, id, timestamp_ntz'2024-01-01 00:00:00') AS timestamp",
        "id * 1.5 AS energy_kwh", "id % 7 AS demand_kw", "id % 5 AS temperature_celsius", "id % 3 AS humidity_percent",
    )
    alerts.fit_detectors(readings, f"{scratch}/detectors")
    assert sorted(os.listdir(f"{scratch}/detectors")) == ["forests", "scores", "statistics", "thresholds"]
    assert spark.read.parquet(f"{scratch}/detectors/scores").columns == ["building_id", "score"]
