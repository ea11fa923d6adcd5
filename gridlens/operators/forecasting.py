"""Relational steps of load forecasting: training frame, future grid and
regressors, storable records, stored-forecast views and forecast evaluation.

The model itself is in ``load_model``; these operators work with any frame
of ``building_id, ds, yhat``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import dec, hour_floor

MAPE_EPSILON = 2.220446049250313e-16


def readings_with_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Each reading with its day's mean outdoor temperature (inner join on building and date).

    Readings without a weather row drop out; a day with two weather rows
    gives the reading twice.
    """
    r = readings.where(F.col("building_id").isNotNull()).select(
        "building_id", "reading_id", F.col("timestamp").alias("ds"), F.col("energy_kwh").cast("double").alias("y"),
        F.to_date("timestamp").alias("_date"),
    )
    w = weather.where(F.col("building_id").isNotNull() & F.col("weather_date").isNotNull()).select(
        "building_id", F.col("weather_date").alias("_date"), "weather_id", F.col("temperature_avg").cast("double").alias("temperature")
    )
    return r.join(w, ["building_id", "_date"]).select("building_id", "reading_id", "weather_id", "ds", "y", "temperature")


READINGS_WITH_WEATHER_SQL = """
SELECT r.building_id, r.reading_id, w.weather_id, r.timestamp AS ds, CAST(r.energy_kwh AS DOUBLE) AS y,
       CAST(w.temperature_avg AS DOUBLE) AS temperature
FROM energy_readings r JOIN weather_data w ON r.building_id = w.building_id AND CAST(r.timestamp AS DATE) = w.weather_date
WHERE r.building_id IS NOT NULL
"""


def future_grid(training: DataFrame, periods: int = 48, step_hours: int = 1) -> DataFrame:
    """``periods`` future timestamps per building after its last training time, keeping its minute offset."""
    last = training.groupBy("building_id").agg(F.max("ds").alias("_last"))
    steps = last.select("building_id", "_last", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step"))
    return steps.select(
        "building_id", "step", (F.col("_last") + F.make_dt_interval(hours=F.col("step") * step_hours)).alias("ds")
    )


FUTURE_GRID_SQL = f"""
WITH t AS ({READINGS_WITH_WEATHER_SQL}), l AS (SELECT building_id, MAX(ds) AS last FROM t GROUP BY 1)
SELECT building_id, CAST(s.range AS INTEGER) AS step, last + s.range * INTERVAL 1 HOUR AS ds
FROM l, range(1, 49) s
"""


def last_day_temperature(training: DataFrame) -> DataFrame:
    """Fallback future temperature: mean temperature over a building's training rows in its last day."""
    last = training.groupBy("building_id").agg(F.max("ds").alias("_last"))
    recent = training.join(last, "building_id").where(F.col("ds") >= F.col("_last") - F.expr("INTERVAL 1 DAY"))
    return recent.groupBy("building_id").agg(F.avg("temperature").alias("fallback_temperature"))


LAST_DAY_TEMPERATURE_SQL = f"""
WITH t AS ({READINGS_WITH_WEATHER_SQL}), l AS (SELECT building_id, MAX(ds) AS last FROM t GROUP BY 1)
SELECT t.building_id, AVG(t.temperature) AS fallback_temperature
FROM t JOIN l ON t.building_id = l.building_id WHERE t.ds >= l.last - INTERVAL 1 DAY GROUP BY 1
"""


def future_regressors(grid: DataFrame, weather: DataFrame, fallback: DataFrame) -> DataFrame:
    """Each future hour with that date's recorded temperature, else the building's last-day fallback."""
    w = weather.where(F.col("building_id").isNotNull()).select(
        "building_id", F.col("weather_date").alias("_date"), "weather_id", F.col("temperature_avg").cast("double").alias("_t")
    )
    g = grid.withColumn("_date", F.to_date("ds"))
    return (
        g.join(w, ["building_id", "_date"], "left")
        .join(fallback, "building_id", "left")
        .select("building_id", "step", "ds", "weather_id", F.coalesce("_t", "fallback_temperature").alias("temperature"))
    )


FUTURE_REGRESSORS_SQL = f"""
WITH g AS ({FUTURE_GRID_SQL}), f AS ({LAST_DAY_TEMPERATURE_SQL})
SELECT g.building_id, g.step, g.ds, w.weather_id, COALESCE(CAST(w.temperature_avg AS DOUBLE), f.fallback_temperature) AS temperature
FROM g LEFT JOIN weather_data w ON g.building_id = w.building_id AND CAST(g.ds AS DATE) = w.weather_date
LEFT JOIN f ON g.building_id = f.building_id
"""


def missing_future_temperatures(regressors: DataFrame) -> DataFrame:
    """Future hours left without any temperature (neither weather nor fallback): the rows a forecast cannot use."""
    return regressors.where(F.col("temperature").isNull())


def forecast_records(forecast: DataFrame, demand_factor: str = "0.8", model_name: str = "gridlens-additive-v1") -> DataFrame:
    """Storable forecast rows: horizon ``48h``, energy rounded half up to 2, demand = energy × factor rounded to 2.

    Rounding is done on the decimal value of ``yhat`` (to 10 places), so a
    value that prints as ``x.xx5`` rounds up.

    ``forecast_id`` is derived from the building and the hour offset of the
    forecast time, so it is unique per (building, hour) and stable across reruns.
    """
    hours = F.floor(F.unix_micros(F.col("ds").cast("timestamp")) / F.lit(3_600_000_000)).cast("bigint")
    exact = F.col("yhat").cast("decimal(38,10)")
    return forecast.select(
        (F.col("building_id") * F.lit(1 << 24) + F.pmod(hours, F.lit(1 << 24))).alias("forecast_id"),
        "building_id",
        F.col("ds").alias("forecast_timestamp"),
        F.lit("48h").alias("forecast_horizon"),
        F.round(exact, 2).cast("decimal(12,3)").alias("forecast_energy_kwh"),
        F.round(exact * dec(demand_factor), 2).cast("decimal(10,3)").alias("forecast_demand_kw"),
        F.lit(model_name).alias("model_name"),
    )


def forecast_window(forecasts: DataFrame) -> DataFrame:
    """Earliest and latest stored forecast time over all buildings, and the row count."""
    return forecasts.agg(
        F.min("forecast_timestamp").alias("min_forecast_time"),
        F.max("forecast_timestamp").alias("max_forecast_time"),
        F.count(F.lit(1)).alias("forecast_rows"),
    )


FORECAST_WINDOW_SQL = """
SELECT MIN(forecast_timestamp) AS min_forecast_time, MAX(forecast_timestamp) AS max_forecast_time, COUNT(*) AS forecast_rows
FROM energy_forecasts
"""


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    """Per building: forecast span, point count and min, max and mean forecast energy."""
    e = F.col("forecast_energy_kwh").cast("double")
    return (
        forecasts.where(F.col("building_id").isNotNull())
        .groupBy("building_id")
        .agg(
            F.min("forecast_timestamp").alias("forecast_start"), F.max("forecast_timestamp").alias("forecast_end"),
            F.count(F.lit(1)).alias("points"), F.min(e).alias("min_yhat"), F.max(e).alias("max_yhat"), F.avg(e).alias("mean_yhat"),
        )
        .orderBy("building_id")
    )


FORECAST_SUMMARY_SQL = """
SELECT building_id, MIN(forecast_timestamp) AS forecast_start, MAX(forecast_timestamp) AS forecast_end, COUNT(*) AS points,
       MIN(CAST(forecast_energy_kwh AS DOUBLE)) AS min_yhat, MAX(CAST(forecast_energy_kwh AS DOUBLE)) AS max_yhat,
       AVG(CAST(forecast_energy_kwh AS DOUBLE)) AS mean_yhat
FROM energy_forecasts WHERE building_id IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def stored_forecast(forecasts: DataFrame, n: int = 48) -> DataFrame:
    """The first ``n`` stored points of every building as ``ds, yhat``."""
    first = F.row_number().over(Window.partitionBy("building_id").orderBy(F.asc_nulls_last("forecast_timestamp"), "forecast_id"))
    return (
        forecasts.where(F.col("building_id").isNotNull())
        .withColumn("_rn", first)
        .where(F.col("_rn") <= n)
        .select("building_id", "forecast_id", F.col("forecast_timestamp").alias("ds"), F.col("forecast_energy_kwh").cast("double").alias("yhat"))
        .orderBy("building_id", "ds", "forecast_id")
    )


STORED_FORECAST_SQL = """
SELECT building_id, forecast_id, forecast_timestamp AS ds, CAST(forecast_energy_kwh AS DOUBLE) AS yhat FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY building_id ORDER BY forecast_timestamp, forecast_id) AS rn
  FROM energy_forecasts WHERE building_id IS NOT NULL)
WHERE rn <= 48 ORDER BY building_id, ds, forecast_id
"""


def history_with_forecast(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """Recent actuals (``latest_readings``) and stored points (``stored_forecast``) as one labelled series."""
    actual = history.select(
        "building_id", F.lit("actual").alias("series"), F.col("reading_id").alias("source_id"), "ds",
        F.col("y").alias("value"), F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
    )
    lower = F.col("yhat_lower") if "yhat_lower" in forecast.columns else F.lit(None).cast("double")
    upper = F.col("yhat_upper") if "yhat_upper" in forecast.columns else F.lit(None).cast("double")
    predicted = forecast.select(
        "building_id", F.lit("forecast").alias("series"), F.col("forecast_id").alias("source_id"), "ds",
        F.col("yhat").alias("value"), lower.alias("lower"), upper.alias("upper"),
    )
    return actual.unionByName(predicted).orderBy("building_id", "ds", "series", "source_id")


def _forecast_hours(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Readings between the first and the last stored forecast hour, which are read first so that the scan can skip all others."""
    first, last = forecasts.agg(F.min("forecast_timestamp"), F.max("forecast_timestamp")).first()
    if first is None:
        return readings.where(F.lit(False))
    start, end = (t.replace(minute=0, second=0, microsecond=0) for t in (first, last + datetime.timedelta(hours=1)))
    return readings.where((F.col("timestamp") >= F.lit(start).cast("timestamp_ntz")) & (F.col("timestamp") < F.lit(end).cast("timestamp_ntz")))


def actual_vs_forecast(readings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Hourly mean forecast beside the hourly mean actual energy, for every stored forecast hour.

    Readings outside the forecasts' span aren't read. The others are first reduced to the (building, hour) keys that have a
    forecast by a semi join, so only those hours are aggregated.
    """
    fc = (
        forecasts.where(F.col("building_id").isNotNull())
        .groupBy("building_id", hour_floor(F.col("forecast_timestamp")).alias("hour"))
        .agg(F.avg(F.col("forecast_energy_kwh").cast("double")).alias("_f"))
    )
    keys = fc.select("building_id", "hour")
    actual = (
        _forecast_hours(readings, forecasts).where(F.col("energy_kwh").isNotNull() & F.col("building_id").isNotNull())
        .select("building_id", hour_floor(F.col("timestamp")).alias("hour"), F.col("energy_kwh").cast("double").alias("_e"))
        .join(keys, ["building_id", "hour"], "left_semi")
        .groupBy("building_id", "hour")
        .agg(F.avg("_e").alias("actual"))
    )
    return (
        fc.join(actual, ["building_id", "hour"], "left")
        .select("building_id", "hour", F.when(F.col("_f") < 0, F.lit(0.0)).otherwise(F.col("_f")).alias("forecasted"), "actual")
        .orderBy("building_id", "hour")
    )


ACTUAL_VS_FORECAST_SQL = """
WITH f AS (SELECT building_id, DATE_TRUNC('hour', forecast_timestamp) AS hour, AVG(CAST(forecast_energy_kwh AS DOUBLE)) AS f
           FROM energy_forecasts WHERE building_id IS NOT NULL GROUP BY 1, 2),
a AS (SELECT building_id, DATE_TRUNC('hour', timestamp) AS hour, AVG(CAST(energy_kwh AS DOUBLE)) AS actual
      FROM energy_readings WHERE energy_kwh IS NOT NULL AND building_id IS NOT NULL GROUP BY 1, 2)
SELECT f.building_id, CAST(f.hour AS TIMESTAMP) AS hour, CASE WHEN f.f < 0 THEN 0.0 ELSE f.f END AS forecasted, a.actual
FROM f LEFT JOIN a ON f.building_id = a.building_id AND f.hour = a.hour ORDER BY 1, 2
"""


def forecast_accuracy(pairs: DataFrame) -> DataFrame:
    """MAE, MAPE %, RMSE and mean bias per building over pairs with both values; no pairs → NULL measures."""
    valid = F.col("actual").isNotNull() & F.col("forecasted").isNotNull()
    e = F.col("actual") - F.col("forecasted")
    def only(expr):
        return F.when(valid, expr)

    return pairs.groupBy("building_id").agg(
        F.count_if(valid).alias("n_pairs"),
        F.avg(only(F.abs(e))).alias("mae"),
        (F.avg(only(F.abs(e) / F.greatest(F.abs(F.col("actual")), F.lit(MAPE_EPSILON)))) * 100).alias("mape"),
        F.sqrt(F.avg(only(e * e))).alias("rmse"),
        F.avg(only(e)).alias("mbe"),
    ).orderBy("building_id")


FORECAST_ACCURACY_SQL = f"""
WITH p AS ({ACTUAL_VS_FORECAST_SQL})
SELECT building_id, COUNT(*) FILTER (WHERE actual IS NOT NULL AND forecasted IS NOT NULL) AS n_pairs,
       AVG(ABS(actual - forecasted)) AS mae,
       AVG(ABS(actual - forecasted) / GREATEST(ABS(actual), {MAPE_EPSILON!r})) * 100 AS mape,
       SQRT(AVG((actual - forecasted) * (actual - forecasted))) AS rmse,
       AVG(actual - forecasted) AS mbe
FROM p GROUP BY 1 ORDER BY 1
"""


def accuracy_grade(accuracy: DataFrame) -> DataFrame:
    """Grade by MAPE: below 20 Excellent, below 40 Good, below 60 Acceptable, else (NULL too) Needs improvement."""
    grade = (
        F.when(F.col("mape") < 20, "Excellent").when(F.col("mape") < 40, "Good").when(F.col("mape") < 60, "Acceptable")
        .otherwise("Needs improvement")
    )
    return accuracy.select("building_id", "mape", grade.alias("grade"))


ACCURACY_GRADE_SQL = f"""
SELECT building_id, mape, CASE WHEN mape < 20 THEN 'Excellent' WHEN mape < 40 THEN 'Good' WHEN mape < 60 THEN 'Acceptable'
       ELSE 'Needs improvement' END AS grade
FROM ({FORECAST_ACCURACY_SQL})
"""


def positional_pairs(readings: DataFrame, forecasts: DataFrame, n: int = 48) -> DataFrame:
    """Forecast positions 1.. paired with the first ``n`` actuals inside the forecast span, by position.

    A building with fewer than ``n`` actuals in its span has no rows.
    """
    fc = forecasts.where(F.col("building_id").isNotNull())
    span = fc.groupBy("building_id").agg(F.min("forecast_timestamp").alias("_start"), F.max("forecast_timestamp").alias("_end"))
    f_pos = fc.select(
        "building_id",
        F.row_number().over(Window.partitionBy("building_id").orderBy(F.asc_nulls_last("forecast_timestamp"), "forecast_id")).alias("position"),
        F.col("forecast_timestamp").alias("forecast_ds"), F.col("forecast_energy_kwh").cast("double").alias("forecast"),
    )
    inside = _forecast_hours(readings, fc).join(span, "building_id").where(F.col("timestamp").between(F.col("_start"), F.col("_end")))
    a_pos = (
        inside.select(
            "building_id", F.row_number().over(Window.partitionBy("building_id").orderBy("timestamp", "reading_id")).alias("position"),
            F.col("timestamp").alias("actual_ds"), F.col("energy_kwh").cast("double").alias("actual"),
        )
        .where(F.col("position") <= n)
    )
    complete = a_pos.groupBy("building_id").agg(F.count(F.lit(1)).alias("_m")).where(F.col("_m") >= n).select("building_id")
    return (
        f_pos.join(a_pos.join(complete, "building_id", "left_semi"), ["building_id", "position"])
        .select("building_id", "position", "forecast_ds", "forecast", "actual_ds", "actual")
        .orderBy("building_id", "position")
    )


POSITIONAL_PAIRS_SQL = """
WITH f AS (SELECT building_id, CAST(ROW_NUMBER() OVER (PARTITION BY building_id ORDER BY forecast_timestamp, forecast_id) AS INTEGER) AS position,
                  forecast_timestamp AS forecast_ds, CAST(forecast_energy_kwh AS DOUBLE) AS forecast
           FROM energy_forecasts WHERE building_id IS NOT NULL),
s AS (SELECT building_id, MIN(forecast_timestamp) AS s, MAX(forecast_timestamp) AS e FROM energy_forecasts
      WHERE building_id IS NOT NULL GROUP BY 1),
a AS (SELECT r.building_id, CAST(ROW_NUMBER() OVER (PARTITION BY r.building_id ORDER BY r.timestamp, r.reading_id) AS INTEGER) AS position,
             r.timestamp AS actual_ds, CAST(r.energy_kwh AS DOUBLE) AS actual
      FROM energy_readings r JOIN s ON r.building_id = s.building_id WHERE r.timestamp BETWEEN s.s AND s.e),
ok AS (SELECT building_id FROM a GROUP BY 1 HAVING COUNT(*) >= 48)
SELECT f.building_id, f.position, f.forecast_ds, f.forecast, a.actual_ds, a.actual
FROM f JOIN a ON f.building_id = a.building_id AND f.position = a.position
WHERE a.position <= 48 AND f.building_id IN (SELECT building_id FROM ok)
ORDER BY 1, 2
"""


def same_time_of_day_mean(training: DataFrame, grid: DataFrame) -> DataFrame:
    """A seasonal-naive forecast: for each future time, the building's mean ``y`` at that hour and minute of day."""
    profile = training.where(F.col("y").isNotNull()).groupBy(
        "building_id", F.hour("ds").alias("_h"), F.minute("ds").alias("_m")
    ).agg(F.avg("y").alias("yhat"))
    return grid.select("building_id", "step", "ds", F.hour("ds").alias("_h"), F.minute("ds").alias("_m")).join(
        profile, ["building_id", "_h", "_m"], "left"
    ).select("building_id", "step", "ds", "yhat")


SAME_TIME_OF_DAY_MEAN_SQL = f"""
WITH t AS ({READINGS_WITH_WEATHER_SQL}), g AS ({FUTURE_GRID_SQL}),
p AS (SELECT building_id, HOUR(ds) AS h, MINUTE(ds) AS m, AVG(y) AS yhat FROM t WHERE y IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.building_id, g.step, g.ds, p.yhat FROM g LEFT JOIN p ON g.building_id = p.building_id AND HOUR(g.ds) = p.h
  AND MINUTE(g.ds) = p.m
"""

FORECAST_RECORDS_SQL = f"""
SELECT building_id, ds AS forecast_timestamp, '48h' AS forecast_horizon,
       CAST(ROUND(CAST(yhat AS DECIMAL(38, 10)), 2) AS DECIMAL(12, 3)) AS forecast_energy_kwh,
       CAST(ROUND(CAST(yhat AS DECIMAL(38, 10)) * 0.8, 2) AS DECIMAL(10, 3)) AS forecast_demand_kw
FROM ({SAME_TIME_OF_DAY_MEAN_SQL})
"""

FORECAST_EVALUATION_SQL = f"""
SELECT building_id, n_pairs, mae, mape, rmse, mbe,
       CASE WHEN mape < 20 THEN 'Excellent' WHEN mape < 40 THEN 'Good' WHEN mape < 60 THEN 'Acceptable'
       ELSE 'Needs improvement' END AS grade
FROM ({FORECAST_ACCURACY_SQL}) ORDER BY building_id
"""


def _history_with_forecast_sql() -> str:
    from gridlens.operators.consumption import LATEST_READINGS_SQL

    return f"""
SELECT building_id, 'actual' AS series, reading_id AS source_id, ds, y AS value, CAST(NULL AS DOUBLE) AS lower,
       CAST(NULL AS DOUBLE) AS upper FROM ({LATEST_READINGS_SQL})
UNION ALL
SELECT building_id, 'forecast', forecast_id, ds, yhat, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM ({STORED_FORECAST_SQL})
"""


HISTORY_WITH_FORECAST_SQL = _history_with_forecast_sql()
