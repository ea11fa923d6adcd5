"""Consumption patterns: totals, load shapes by hour and weekday, monthly series.

Aggregations run per ``building_id`` before any join with ``buildings``, so
the fact table is reduced map-side (partial aggregation) and only one row per
building (or building-month) reaches the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import exact_quotient, round_to, weekday0


def _named(per_building: DataFrame, buildings: DataFrame, *columns: str) -> DataFrame:
    return per_building.join(buildings.select("building_id", *columns), "building_id")


def top_consumers(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` building ids with the largest total kWh (orphan ids included), ranked 1..k."""
    totals = (
        readings.where(F.col("building_id").isNotNull())
        .groupBy("building_id")
        .agg(F.sum("energy_kwh").cast("decimal(38,3)").alias("total_kwh"))
    )
    top = totals.orderBy(F.desc_nulls_last("total_kwh"), "building_id").limit(k)
    order = Window.orderBy(F.desc_nulls_last("total_kwh"), "building_id")
    return top.select(F.row_number().over(order).alias("rank"), "building_id", "total_kwh")


TOP_CONSUMERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_kwh DESC NULLS LAST, building_id) AS INTEGER) AS rank,
       building_id, total_kwh
FROM (SELECT building_id, CAST(SUM(energy_kwh) AS DECIMAL(38,3)) AS total_kwh
      FROM energy_readings WHERE building_id IS NOT NULL GROUP BY building_id)
ORDER BY total_kwh DESC NULLS LAST, building_id
LIMIT 10
"""


def building_stats(readings: DataFrame, k: int = 10) -> DataFrame:
    """Energy and demand statistics per building id for the ``k`` largest consumers."""
    stats = (
        readings.where(F.col("building_id").isNotNull())
        .groupBy("building_id")
        .agg(
            round_to(F.sum("energy_kwh"), 2, "double").alias("total_kwh"),
            exact_quotient(F.sum("energy_kwh"), F.count("energy_kwh")).cast("double").alias("mean_kwh"),
            round_to(F.max("energy_kwh"), 2, "double").alias("max_kwh"),
            exact_quotient(F.sum("demand_kw"), F.count("demand_kw")).cast("double").alias("mean_kw"),
            round_to(F.max("demand_kw"), 2, "double").alias("max_kw"),
        )
    )
    return stats.orderBy(F.desc_nulls_last("total_kwh"), "building_id").limit(k)


def _duck_round2_avg(col: str) -> str:
    # Exact half-up rounding of a 3-decimal mean to 2 places, in integer arithmetic.
    n = f"CAST(SUM({col}) * 1000 AS HUGEINT)"
    d = f"(COUNT({col}) * 10)"
    return (
        f"CAST(CASE WHEN COUNT({col}) = 0 THEN NULL WHEN {n} >= 0 THEN (2 * {n} + {d}) // (2 * {d}) "
        f"ELSE -((2 * (-{n}) + {d}) // (2 * {d})) END AS DOUBLE) / 100"
    )


BUILDING_STATS_SQL = f"""
SELECT building_id,
       CAST(ROUND(SUM(energy_kwh), 2) AS DOUBLE) AS total_kwh,
       {_duck_round2_avg('energy_kwh')} AS mean_kwh,
       CAST(ROUND(MAX(energy_kwh), 2) AS DOUBLE) AS max_kwh,
       {_duck_round2_avg('demand_kw')} AS mean_kw,
       CAST(ROUND(MAX(demand_kw), 2) AS DOUBLE) AS max_kw
FROM energy_readings WHERE building_id IS NOT NULL
GROUP BY building_id
ORDER BY total_kwh DESC NULLS LAST, building_id
LIMIT 10
"""


def temperature_correlation(readings: DataFrame) -> DataFrame:
    """Pearson correlation of temperature and energy over complete pairs.

    Written as covariance over the product of deviations so that a constant
    column yields NULL instead of a division error.
    """
    pairs = readings.where(F.col("energy_kwh").isNotNull() & F.col("temperature_celsius").isNotNull()).select(
        F.col("energy_kwh").cast("double").alias("e"), F.col("temperature_celsius").cast("double").alias("t")
    )
    return pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.try_divide(F.covar_samp("e", "t"), F.stddev_samp("e") * F.stddev_samp("t")).alias("correlation"),
    )


TEMPERATURE_CORRELATION_SQL = """
SELECT COUNT(*) AS n_pairs,
       CASE WHEN COUNT(*) < 2 OR STDDEV_SAMP(CAST(energy_kwh AS DOUBLE)) = 0
              OR STDDEV_SAMP(CAST(temperature_celsius AS DOUBLE)) = 0 THEN NULL
            ELSE CORR(CAST(energy_kwh AS DOUBLE), CAST(temperature_celsius AS DOUBLE)) END AS correlation
FROM energy_readings WHERE energy_kwh IS NOT NULL AND temperature_celsius IS NOT NULL
"""


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean interval kWh by hour of day over all readings.

    The mean is a quotient of whole watt-hours, so hours with equal means get equal doubles.
    """
    watt_hours = (F.sum("energy_kwh") * F.lit(1000)).cast("double")
    return (
        readings.groupBy(F.hour("timestamp").alias("hour"))
        .agg(F.try_divide(watt_hours, F.count("energy_kwh") * F.lit(1000)).alias("mean_kwh"))
        .orderBy("hour")
    )


HOURLY_PROFILE_SQL = """
SELECT CAST(HOUR(timestamp) AS INTEGER) AS hour, AVG(CAST(energy_kwh AS DOUBLE)) AS mean_kwh
FROM energy_readings GROUP BY 1 ORDER BY 1
"""


def peak_hour(profile: DataFrame) -> DataFrame:
    """The hour with the highest mean from ``hourly_profile``; the earliest hour wins ties."""
    return profile.orderBy(F.desc_nulls_last("mean_kwh"), "hour").limit(1)


PEAK_HOUR_SQL = f"""
SELECT hour, mean_kwh FROM ({HOURLY_PROFILE_SQL}) ORDER BY mean_kwh DESC NULLS LAST, hour LIMIT 1
"""


def weekday_profile(readings: DataFrame) -> DataFrame:
    """Mean interval kWh by weekday, Monday = 0, with the English day name of the date."""
    return (
        readings.groupBy(weekday0(F.col("timestamp")).alias("day_of_week"))
        .agg(
            F.first(F.date_format("timestamp", "EEEE")).alias("day_name"),
            F.avg(F.col("energy_kwh").cast("double")).alias("mean_kwh"),
        )
        .orderBy("day_of_week")
    )


WEEKDAY_PROFILE_SQL = """
SELECT CAST((DAYOFWEEK(timestamp) + 6) % 7 AS INTEGER) AS day_of_week, MIN(DAYNAME(timestamp)) AS day_name,
       AVG(CAST(energy_kwh AS DOUBLE)) AS mean_kwh
FROM energy_readings GROUP BY 1 ORDER BY 1
"""


def energy_by_building_type(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Total kWh per building type exactly as stored (NULL is its own type)."""
    per_building = readings.groupBy("building_id").agg(F.sum("energy_kwh").alias("kwh"))
    return (
        _named(per_building, buildings, "building_type")
        .groupBy("building_type")
        .agg(round_to(F.sum("kwh"), 2, "decimal(38,2)").alias("total_energy"))
        .orderBy(F.desc_nulls_first("total_energy"), F.asc_nulls_last("building_type"))
    )


ENERGY_BY_BUILDING_TYPE_SQL = """
SELECT b.building_type, CAST(ROUND(SUM(r.energy_kwh), 2) AS DECIMAL(38,2)) AS total_energy
FROM energy_readings r JOIN buildings b ON r.building_id = b.building_id
GROUP BY b.building_type ORDER BY total_energy DESC NULLS FIRST
"""


def occupancy_energy(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Occupancy rate beside total kWh per building, for comparison."""
    per_building = readings.groupBy("building_id").agg(F.sum("energy_kwh").alias("kwh"))
    return _named(per_building, buildings, "building_name", "occupancy_rate").select(
        "building_id", "building_name", "occupancy_rate",
        round_to(F.col("kwh"), 2, "decimal(38,2)").alias("total_energy"),
    ).orderBy(F.desc_nulls_first("total_energy"), "building_id")


OCCUPANCY_ENERGY_SQL = """
SELECT b.building_id, b.building_name, b.occupancy_rate,
       CAST(ROUND(SUM(r.energy_kwh), 2) AS DECIMAL(38,2)) AS total_energy
FROM energy_readings r JOIN buildings b ON r.building_id = b.building_id
GROUP BY b.building_id, b.building_name, b.occupancy_rate
ORDER BY total_energy DESC NULLS FIRST, b.building_id
"""


def monthly_consumption(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """``monthly_consumption_of`` the readings' monthly energy."""
    months = [F.year("timestamp").alias("year"), F.month("timestamp").alias("month")]
    return monthly_consumption_of(readings.groupBy("building_id", *months).agg(F.sum("energy_kwh").alias("energy_kwh")), buildings)


def monthly_consumption_of(totals: DataFrame, buildings: DataFrame) -> DataFrame:
    """kWh per building and calendar month with a ``yyyy-MM`` label."""
    monthly = totals.select("building_id", "year", "month", F.col("energy_kwh").alias("kwh"))
    return _named(monthly, buildings, "building_name").select(
        "building_id", "building_name", "year", "month",
        round_to(F.col("kwh"), 2, "decimal(38,2)").alias("monthly_kwh"),
        F.format_string("%04d-%02d", "year", "month").alias("month_year"),
    ).orderBy("building_name", "building_id", "year", "month")


MONTHLY_CONSUMPTION_SQL = """
SELECT b.building_id, b.building_name, CAST(YEAR(r.timestamp) AS INTEGER) AS year,
       CAST(MONTH(r.timestamp) AS INTEGER) AS month,
       CAST(ROUND(SUM(r.energy_kwh), 2) AS DECIMAL(38,2)) AS monthly_kwh,
       STRFTIME(MIN(r.timestamp), '%Y-%m') AS month_year
FROM energy_readings r JOIN buildings b ON r.building_id = b.building_id
GROUP BY 1, 2, 3, 4 ORDER BY 2, 1, 3, 4
"""


def weather_normalised(
    readings: DataFrame, weather: DataFrame, buildings: DataFrame, effects: DataFrame, reference_temperature: float | None = None
) -> DataFrame:
    """Monthly energy as it would have been at a reference temperature.

    ``effects`` holds each building's ``effect_kwh_per_degree`` per reading.
    The reference is the building's own mean temperature unless one is given.
    Readings are counted per day before the day's temperature is attached.
    """
    days = readings.groupBy("building_id", F.to_date("timestamp").alias("_date")).agg(F.count("energy_kwh").alias("_n"))
    warmth = weather.groupBy("building_id", F.col("weather_date").alias("_date")).agg(
        F.avg(F.col("temperature_avg").cast("double")).alias("_t")
    )
    known = days.join(warmth, ["building_id", "_date"]).where("_t IS NOT NULL AND _n > 0")
    months = known.groupBy("building_id", F.year("_date").alias("year"), F.month("_date").alias("month")).agg(
        F.sum("_n").alias("complete_readings"), F.sum(F.col("_n") * F.col("_t")).alias("_warmth")
    )
    own = months.groupBy("building_id").agg((F.sum("_warmth") / F.sum("complete_readings")).alias("_own"))
    reference = F.col("_own") if reference_temperature is None else F.lit(float(reference_temperature))
    excess = F.col("_warmth") - F.col("complete_readings") * F.col("reference_temperature")
    return (
        monthly_consumption(readings, buildings)
        .join(months, ["building_id", "year", "month"], "left")
        .join(own, "building_id", "left")
        .join(effects, "building_id", "left")
        .withColumn("reference_temperature", reference)
        .select(
            "building_id", "year", "month", "monthly_kwh",
            F.coalesce("complete_readings", F.lit(0).cast("bigint")).alias("complete_readings"),
            (F.col("_warmth") / F.col("complete_readings")).alias("mean_temperature"),
            "reference_temperature", "effect_kwh_per_degree",
            (F.col("monthly_kwh").cast("double") - F.col("effect_kwh_per_degree") * F.coalesce(excess, F.lit(0.0))).alias("normalised_kwh"),
        )
    )


def top_building_trends(monthly: DataFrame, k: int = 5) -> DataFrame:
    """Monthly rows of the ``k`` buildings with the largest sum of rounded monthly kWh.

    The ``k`` winners form a proven-small side, broadcast into a semi join.
    """
    winners = (
        monthly.groupBy("building_id")
        .agg(F.sum("monthly_kwh").alias("sum_kwh"))
        .orderBy(F.desc_nulls_last("sum_kwh"), "building_id")
        .limit(k)
        .select("building_id")
    )
    return monthly.join(F.broadcast(winners), "building_id", "left_semi").orderBy(
        "building_name", "building_id", "year", "month"
    )


TOP_BUILDING_TRENDS_SQL = f"""
WITH m AS ({MONTHLY_CONSUMPTION_SQL}),
w AS (SELECT building_id FROM m GROUP BY building_id ORDER BY SUM(monthly_kwh) DESC NULLS LAST, building_id LIMIT 5)
SELECT m.* FROM m WHERE building_id IN (SELECT building_id FROM w) ORDER BY building_name, building_id, year, month
"""


def latest_readings(readings: DataFrame, n: int = 48) -> DataFrame:
    """The last ``n`` readings (rows, not hours) of every building as ``ds, y``, oldest first.

    ``row_number() <= n`` over a building window is planned as a per-group
    limit, applied in each map task before the shuffle, so a building with a
    huge share of readings still ships only ``n`` rows per task.
    """
    w = Window.partitionBy("building_id").orderBy(F.desc("timestamp"), F.desc("reading_id"))
    return (
        readings.where(F.col("building_id").isNotNull())
        .select("building_id", "reading_id", "timestamp", "energy_kwh")
        .withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= n)
        .select(
            "building_id", "reading_id", F.col("timestamp").alias("ds"), F.col("energy_kwh").cast("double").alias("y")
        )
        .orderBy("building_id", "ds", "reading_id")
    )


LATEST_READINGS_SQL = """
SELECT building_id, reading_id, timestamp AS ds, CAST(energy_kwh AS DOUBLE) AS y
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY building_id ORDER BY timestamp DESC, reading_id DESC) AS rn
      FROM energy_readings WHERE building_id IS NOT NULL)
WHERE rn <= 48 ORDER BY building_id, ds, reading_id
"""
