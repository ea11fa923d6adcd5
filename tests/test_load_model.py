"""The additive load model: planted effects are recovered and its outputs obey their laws."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlens.operators import forecasting, load_model

SLOPE_PER_DAY = 0.02
DAILY_AMPLITUDE = 3.0
TEMP_SLOPE = 0.4


def _planted(spark, buildings=(7, 8), days=60):
    rng = np.random.default_rng(3)
    rows, wx = [], []
    start = 1_700_000_000 - 1_700_000_000 % 86400
    for b in buildings:
        temps = 12 + 6 * rng.standard_normal(days)
        for d in range(days):
            wx.append((b * 1000 + d, b, d, float(round(temps[d], 2))))
            for q in range(96):
                t = start + d * 86400 + q * 900
                hour = (t % 86400) / 3600
                y = 20 + SLOPE_PER_DAY * d + DAILY_AMPLITUDE * math.sin(2 * math.pi * hour / 24) + TEMP_SLOPE * temps[d]
                rows.append((b * 100000 + d * 96 + q, b, t, float(y + rng.normal(0, 0.2))))
    readings = spark.createDataFrame(rows, "reading_id long, building_id long, t long, y double").select(
        "building_id", "reading_id", F.timestamp_seconds("t").cast("timestamp_ntz").alias("ds"), "y",
        F.floor((F.col("t") - F.lit(start)) / 86400).cast("int").alias("day"),
    )
    weather = spark.createDataFrame(wx, "weather_id long, building_id long, day int, temperature double")
    training = readings.join(weather, ["building_id", "day"]).select("building_id", "reading_id", "weather_id", "ds", "y", "temperature")
    return training


@pytest.fixture(scope="module")
def fitted(spark):
    training = _planted(spark).cache()
    models = load_model.fit_load_models(training).cache()
    return training, models


def test_planted_trend_daily_wave_and_temperature_slope_are_recovered(fitted):
    training, models = fitted
    comp = load_model.forecast_components(training, training.select("building_id", F.lit(0).alias("step"), "ds", "temperature").limit(0), models)
    pdf = comp.where("building_id = 7").orderBy("ds").toPandas()
    days = (pdf["ds"] - pdf["ds"].iloc[0]).dt.total_seconds() / 86400
    slope = np.polyfit(days, pdf["trend"], 1)[0]
    assert abs(slope - SLOPE_PER_DAY) < 0.01
    assert abs(pdf["daily"].max() - DAILY_AMPLITUDE) < 0.3
    tpdf = training.where("building_id = 7").select("ds", "temperature").distinct().toPandas().merge(pdf, on="ds")
    t_slope = np.polyfit(tpdf["temperature"], tpdf["temperature_effect"], 1)[0]
    assert abs(t_slope - TEMP_SLOPE) < 0.05


def test_components_add_up_and_repeat(fitted):
    training, models = fitted
    pdf = load_model.forecast_components(
        training, training.select("building_id", F.lit(0).alias("step"), "ds", "temperature").limit(0), models
    ).toPandas()
    total = pdf[["trend", "yearly", "weekly", "daily", "temperature_effect"]].sum(axis=1)
    assert np.allclose(total, pdf["yhat_raw"], atol=1e-9)
    b = pdf[pdf.building_id == 7].set_index("ds")
    week = b["weekly"]
    shifted = week.reindex(week.index + np.timedelta64(7, "D")).dropna()
    assert np.allclose(shifted.to_numpy(), week.loc[shifted.index - np.timedelta64(7, "D")].to_numpy(), atol=1e-6)


def test_forecast_band_and_clipped_components_agree(spark, fitted):
    training, models = fitted
    grid = forecasting.future_grid(training)
    fallback = forecasting.last_day_temperature(training)
    regressors = grid.join(fallback, "building_id").select(
        "building_id", "step", "ds", F.lit(None).cast("long").alias("weather_id"), F.col("fallback_temperature").alias("temperature")
    )
    fc = load_model.forecast(models, regressors).toPandas()
    assert len(fc) == 2 * 48
    assert (fc.yhat_lower <= fc.yhat).all() and (fc.yhat <= fc.yhat_upper).all()
    comp = load_model.forecast_components(training.limit(0), regressors, models).toPandas()
    merged = fc.merge(comp, on=["building_id", "ds"])
    assert np.allclose(merged.yhat, merged.yhat_raw.clip(lower=0))
    again = load_model.forecast(load_model.fit_load_models(training.repartition(7)), regressors).toPandas()
    both = fc.merge(again, on=["building_id", "step"])
    assert np.allclose(both.yhat_x, both.yhat_y, rtol=1e-7)


def test_band_covers_held_out_actuals(spark):
    training = _planted(spark, buildings=(9,), days=40)
    cut = training.agg(F.max("ds")).first()[0] - np.timedelta64(2, "D")
    train = training.where(F.col("ds") <= F.lit(cut))
    held = training.where(F.col("ds") > F.lit(cut))
    models = load_model.fit_load_models(train)
    future = held.select("building_id", F.lit(0).alias("step"), "ds", "temperature")
    band = load_model.components(future, models).toPandas()
    pred = load_model.forecast(models, held.select(
        "building_id", F.row_number().over(Window.orderBy("ds")).alias("step"),
        "ds", F.lit(None).cast("long").alias("weather_id"), "temperature")).toPandas()
    actual = held.toPandas().merge(pred, on="ds")
    inside = ((actual.y >= actual.yhat_lower) & (actual.y <= actual.yhat_upper)).mean()
    assert 0.6 <= inside <= 0.97
    assert len(band) == len(actual)


def test_short_buildings_get_no_model(spark):
    training = spark.createDataFrame(
        [(1, 1, 1, "2024-01-01 00:00:00", 1.0, 5.0), (2, 2, 2, "2024-01-01 00:00:00", 1.0, 5.0),
         (2, 3, 2, "2024-01-01 00:15:00", 2.0, None)],
        "building_id long, reading_id long, weather_id long, ts string, y double, temperature double",
    ).select("building_id", "reading_id", "weather_id", F.to_timestamp_ntz("ts").alias("ds"), "y", "temperature")
    assert load_model.fit_load_models(training).count() == 0


def test_backtest_on_the_portfolio_is_accurate_and_calibrated(spark):
    from tests.conftest import sf_dir
    from gridlens.plans import forecast as forecast_plans

    rows = forecast_plans.load_model_backtest(spark, sf_dir("sf0.01")).collect()
    assert rows
    for r in rows:
        assert r.held_out_rows > 0
        assert r.mape < 25
        assert 0.6 <= r.band_coverage <= 1.0


def test_a_short_history_borrows_the_yearly_shape_of_the_portfolio(spark):
    """Three buildings share a yearly wave of a fifth of their load; one is known for 200 days only, from its peak on down."""
    hours = F.explode(F.sequence(F.lit(0), F.lit(2 * 8766 - 1))).alias("h")
    made = spark.createDataFrame([(1, 40.0, 0), (2, 90.0, 0), (3, 15.0, 10_000)], "building_id long, load double, first int").select("*", hours)
    year = 2 * math.pi * F.col("h") / 8766
    training = made.where("h >= first AND (building_id < 3 OR h < first + 4800)").select(
        "building_id", F.timestamp_seconds(F.col("h") * 3600 + 1_672_531_200).cast("timestamp_ntz").alias("ds"),
        (F.col("load") * (1 + 0.2 * F.cos(year) + 0.02 * F.sin(F.col("h") * 7.7))).alias("y"), (10 + 5 * F.sin(F.col("h") * 0.31)).alias("temperature"),
    )
    unseen = training.where("building_id = 1").select(F.lit(3).cast("long").alias("building_id"), "ds", "temperature")

    def yearly(**options):
        found = load_model.components(unseen, load_model.fit_load_models(training, **options)).orderBy("ds").toPandas()["yearly"].to_numpy()
        return found - found.mean()

    wave = 15 * 0.2 * np.cos(2 * np.pi * np.arange(2 * 8766) / 8766)
    assert np.abs(yearly() - wave).max() < 0.6
    assert np.abs(yearly(pooling=0.0) - wave).max() > 1.5
    assert np.abs(yearly(seasons=("weekly", "daily"))).max() == 0


def test_components_come_from_one_step_over_batches_and_keep_missing_values(spark, fitted):
    training, models = fitted[:2]
    rows = training.select("building_id", "ds", "temperature").limit(3)
    split = load_model.components(rows.unionByName(rows.withColumn("temperature", F.lit(None).cast("double"))), models)
    assert split._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    for r in split.collect():
        assert r.trend is not None and (r.temperature_effect is None) == (r.yhat_raw is None) == (r.temperature is None)
