"""Anomaly features, flags and their summaries, and recorded waste incidents.

The detector itself (``isolation_forest``) only produces a score per
reading; everything here is relational and works with any score column.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import dec, money, ratio_percent, weekday0
from gridlens.functions.quantiles import exact_quantiles
from gridlens.session import stored

MEASURES = ("energy_kwh", "demand_kw", "temperature_celsius", "humidity_percent")
FEATURES = (*MEASURES, "hour", "day_of_week")


def calendar_features(readings: DataFrame) -> DataFrame:
    """Every reading with its measures as doubles plus hour, weekday (Monday = 0) and month."""
    return readings.select(
        "reading_id", "building_id", "timestamp",
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
        F.hour("timestamp").alias("hour"),
        weekday0(F.col("timestamp")).alias("day_of_week"),
        F.month("timestamp").alias("month"),
    )


CALENDAR_FEATURES_SQL = """
SELECT reading_id, building_id, timestamp, CAST(energy_kwh AS DOUBLE) AS energy_kwh, CAST(demand_kw AS DOUBLE) AS demand_kw,
       CAST(temperature_celsius AS DOUBLE) AS temperature_celsius, CAST(humidity_percent AS DOUBLE) AS humidity_percent,
       CAST(HOUR(timestamp) AS INTEGER) AS hour, CAST((DAYOFWEEK(timestamp) + 6) % 7 AS INTEGER) AS day_of_week,
       CAST(MONTH(timestamp) AS INTEGER) AS month
FROM energy_readings
"""


def feature_statistics(features: DataFrame) -> DataFrame:
    """Mean and population deviation of the six detector features, per building."""
    return features.where(F.col("building_id").isNotNull()).groupBy("building_id").agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_mu_{c}") for c in FEATURES],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}") for c in FEATURES],
    )


def standardize_features(features: DataFrame, statistics: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-building z-scores of the six detector features (population deviation; 0 for a constant feature).

    Means and deviations are one row per building. They come from ``features``
    itself unless stored ``statistics`` are given, and are stored before the join
    is planned: while they are few, the readings stay where they are. Columns
    named in ``keep`` are passed through.
    """
    stats = stored(feature_statistics(features), "feature-statistics") if statistics is None else statistics
    kept = [F.col(c).alias(f"_kept_{c}") for c in keep]
    rows = features.where(F.col("building_id").isNotNull()).select(
        "reading_id", "building_id", *kept, *[F.col(c).cast("double").alias(c) for c in FEATURES]
    )
    z = [
        F.when(F.col(c).isNull(), None)
        .when(F.col(f"_sd_{c}") == 0, F.lit(0.0))
        .otherwise((F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}"))
        .alias(f"z_{c}")
        for c in FEATURES
    ]
    return rows.join(stats, "building_id").select("reading_id", "building_id", *[F.col(f"_kept_{c}").alias(c) for c in keep], *z)


def _standardize_sql() -> str:
    feats = {
        "energy_kwh": "CAST(energy_kwh AS DOUBLE)", "demand_kw": "CAST(demand_kw AS DOUBLE)",
        "temperature_celsius": "CAST(temperature_celsius AS DOUBLE)", "humidity_percent": "CAST(humidity_percent AS DOUBLE)",
        "hour": "CAST(HOUR(timestamp) AS DOUBLE)", "day_of_week": "CAST((DAYOFWEEK(timestamp) + 6) % 7 AS DOUBLE)",
    }
    inner = ", ".join(f"{e} AS {c}" for c, e in feats.items())
    z = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN STDDEV_POP({c}) OVER w = 0 THEN 0.0 "
        f"ELSE ({c} - AVG({c}) OVER w) / STDDEV_POP({c}) OVER w END AS z_{c}"
        for c in feats
    )
    return (
        f"SELECT reading_id, building_id, {z} FROM (SELECT reading_id, building_id, {inner} FROM energy_readings "
        f"WHERE building_id IS NOT NULL) WINDOW w AS (PARTITION BY building_id)"
    )


STANDARDIZE_FEATURES_SQL = _standardize_sql()


def median_distance_scores(readings: DataFrame) -> DataFrame:
    """Score = |energy − the building's median energy| (linear-interpolation median).

    Readings without a building are left out; a NULL energy gives a NULL
    score. The median is an exact grouped quantile that stays bounded for a
    building holding most of the rows.
    """
    rows = readings.where(F.col("building_id").isNotNull()).select(
        "reading_id", "building_id", "timestamp", F.col("energy_kwh").cast("double").alias("energy_kwh")
    )
    medians = exact_quantiles(rows, "energy_kwh", [0.5], ["building_id"]).select("building_id", F.col("q0").alias("_median"))
    return rows.join(medians, "building_id", "left").select(
        "reading_id", "building_id", "timestamp", "energy_kwh", F.abs(F.col("energy_kwh") - F.col("_median")).alias("score")
    )


MEDIAN_DISTANCE_SQL = """
SELECT r.reading_id, r.building_id, r.timestamp, CAST(r.energy_kwh AS DOUBLE) AS energy_kwh,
       ABS(CAST(r.energy_kwh AS DOUBLE) - m.med) AS score
FROM energy_readings r
LEFT JOIN (SELECT building_id, QUANTILE_CONT(CAST(energy_kwh AS DOUBLE), 0.5) AS med FROM energy_readings
           WHERE building_id IS NOT NULL AND energy_kwh IS NOT NULL GROUP BY 1) m ON r.building_id = m.building_id
WHERE r.building_id IS NOT NULL
"""

FLAG_ANOMALIES_SQL = f"""
WITH s AS ({MEDIAN_DISTANCE_SQL}),
t AS (SELECT building_id, QUANTILE_CONT(score, 0.99) AS thr FROM s WHERE score IS NOT NULL GROUP BY 1)
SELECT s.reading_id, s.building_id, s.timestamp, s.energy_kwh, s.score,
       CAST(CASE WHEN s.score IS NULL THEN NULL WHEN s.score > t.thr THEN -1 ELSE 1 END AS INTEGER) AS anomaly
FROM s LEFT JOIN t ON s.building_id = t.building_id
"""

ANOMALY_RATE_SQL = f"""
SELECT building_id, COUNT(*) AS total_readings, COUNT(*) FILTER (WHERE anomaly = 1) AS normal_count,
       COUNT(*) FILTER (WHERE anomaly = -1) AS anomaly_count,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE anomaly = -1) AS DECIMAL(38, 10)) * 100 / COUNT(*), 2) AS DOUBLE) AS anomaly_percent
FROM ({FLAG_ANOMALIES_SQL}) WHERE anomaly IS NOT NULL GROUP BY 1 ORDER BY 1
"""

ANOMALIES_BY_HOUR_SQL = f"""
SELECT building_id, hour, anomaly_count FROM (
  SELECT building_id, CAST(HOUR(timestamp) AS INTEGER) AS hour, COUNT(*) AS anomaly_count,
         ROW_NUMBER() OVER (PARTITION BY building_id ORDER BY CAST(HOUR(timestamp) AS INTEGER)) AS rn
  FROM ({FLAG_ANOMALIES_SQL}) WHERE anomaly = -1 GROUP BY 1, 2)
WHERE rn <= 10 ORDER BY 1, 2
"""

ANOMALIES_BY_WEEKDAY_SQL = f"""
SELECT building_id, CAST((DAYOFWEEK(timestamp) + 6) % 7 AS INTEGER) AS day_of_week, COUNT(*) AS anomaly_count
FROM ({FLAG_ANOMALIES_SQL}) WHERE anomaly = -1 GROUP BY 1, 2 ORDER BY 1, 2
"""

ANOMALY_SAMPLE_SQL = f"""
SELECT reading_id, building_id, timestamp, energy_kwh, CAST(HOUR(timestamp) AS INTEGER) AS hour,
       CAST((DAYOFWEEK(timestamp) + 6) % 7 AS INTEGER) AS day_of_week FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY building_id ORDER BY timestamp, reading_id) AS rn
  FROM ({FLAG_ANOMALIES_SQL}) WHERE anomaly = -1)
WHERE rn <= 10 ORDER BY building_id, timestamp, reading_id
"""


def flag_anomalies(scored: DataFrame, contamination: float = 0.01, score: str = "score") -> DataFrame:
    """``anomaly`` = −1 where the score is strictly above its building's ``1 − contamination`` quantile, else 1.

    The threshold is the exact linearly interpolated quantile of the
    building's non-null scores; a NULL score gives a NULL flag.
    """
    thresholds = exact_quantiles(scored, score, [1.0 - contamination], ["building_id"]).select(
        "building_id", F.col("q0").alias("_threshold")
    )
    flag = F.when(F.col(score).isNull(), F.lit(None).cast("int")).when(F.col(score) > F.col("_threshold"), F.lit(-1)).otherwise(F.lit(1))
    return scored.join(F.broadcast(thresholds), "building_id", "left").withColumn("anomaly", flag).drop("_threshold")


def anomaly_rate(flags: DataFrame) -> DataFrame:
    """Per building: scored readings, normal and anomalous counts, and the anomalous percentage."""
    return (
        flags.where(F.col("anomaly").isNotNull())
        .groupBy("building_id")
        .agg(
            F.count(F.lit(1)).alias("total_readings"),
            F.count_if(F.col("anomaly") == 1).alias("normal_count"),
            F.count_if(F.col("anomaly") == -1).alias("anomaly_count"),
        )
        .withColumn(
            "anomaly_percent",
            ratio_percent(F.col("anomaly_count").cast("decimal(20,0)"), F.col("total_readings")).cast("double"),
        )
        .orderBy("building_id")
    )


def anomalies_by_hour(flags: DataFrame, n: int = 10) -> DataFrame:
    """Flagged counts per building for the first ``n`` hours of day that have any (in hour order)."""
    counts = flags.where(F.col("anomaly") == -1).groupBy("building_id", F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("anomaly_count")
    )
    first = F.row_number().over(Window.partitionBy("building_id").orderBy("hour"))
    return counts.withColumn("_rn", first).where(F.col("_rn") <= n).drop("_rn").orderBy("building_id", "hour")


def anomalies_by_weekday(flags: DataFrame) -> DataFrame:
    """Flagged counts per building and weekday (Monday = 0)."""
    return (
        flags.where(F.col("anomaly") == -1)
        .groupBy("building_id", weekday0(F.col("timestamp")).alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
        .orderBy("building_id", "day_of_week")
    )


def anomaly_sample(flags: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest flagged readings of each building with energy, hour and weekday."""
    earliest = F.row_number().over(Window.partitionBy("building_id").orderBy("timestamp", "reading_id"))
    return (
        flags.where(F.col("anomaly") == -1)
        .withColumn("_rn", earliest)
        .where(F.col("_rn") <= n)
        .select(
            "reading_id", "building_id", "timestamp", F.col("energy_kwh").cast("double").alias("energy_kwh"),
            F.hour("timestamp").alias("hour"), weekday0(F.col("timestamp")).alias("day_of_week"),
        )
        .orderBy("building_id", "timestamp", "reading_id")
    )


def waste_events(incidents: DataFrame, buildings: DataFrame) -> DataFrame:
    """Recorded incidents with their building name, costliest first (NULL costs first)."""
    return (
        incidents.join(buildings.select("building_id", "building_name"), "building_id")
        .select("anomaly_id", "building_name", "anomaly_type", "severity", "description", "cost_impact_eur", "status", "detected_at")
        .orderBy(F.desc_nulls_first("cost_impact_eur"), "anomaly_id")
    )


WASTE_EVENTS_SQL = """
SELECT a.anomaly_id, b.building_name, a.anomaly_type, a.severity, a.description, a.cost_impact_eur, a.status, a.detected_at
FROM anomalies a JOIN buildings b ON a.building_id = b.building_id
ORDER BY a.cost_impact_eur DESC NULLS FIRST, a.anomaly_id
"""


def waste_projection(
    incidents: DataFrame,
    buildings: DataFrame,
    annual_factor: Fraction = Fraction(52, 2),
    portfolio_factor: Fraction = Fraction(50, 3),
) -> DataFrame:
    """Incident count and cost per building, projected to a year and to the portfolio by fixed factors.

    The factors are exact fractions: the total is multiplied by both
    numerators and divided by both denominators last.
    """
    per_building = incidents.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("anomaly_count"), money(F.sum("cost_impact_eur")).alias("total_cost_2years")
    )
    total = F.col("total_cost_2years")
    annual = total * dec(annual_factor.numerator) / dec(annual_factor.denominator)
    whole = total * dec(annual_factor.numerator * portfolio_factor.numerator) / dec(annual_factor.denominator * portfolio_factor.denominator)
    return (
        per_building.join(buildings.select("building_id", "building_name"), "building_id")
        .select("building_id", "building_name", "anomaly_count", "total_cost_2years",
                money(annual).alias("annual_projection_eur"), money(whole).alias("portfolio_projection_eur"))
        .orderBy(F.desc_nulls_first("total_cost_2years"), "building_id")
    )


def _projection(total: str, num: int, den: int) -> str:
    # Exact half-up rounding of total × num / den to cents, total being a 2-decimal amount.
    n = f"CAST({total} * 100 AS HUGEINT) * {num}"
    return (
        f"CAST(CASE WHEN {total} IS NULL THEN NULL WHEN {n} >= 0 THEN ((2 * {n} + {den}) // (2 * {den})) "
        f"ELSE -((2 * (-{n}) + {den}) // (2 * {den})) END AS DECIMAL(38,0)) / 100"
    )


WASTE_PROJECTION_SQL = f"""
WITH t AS (SELECT a.building_id, b.building_name, COUNT(*) AS anomaly_count,
                  CAST(ROUND(SUM(a.cost_impact_eur), 2) AS DECIMAL(38,2)) AS total_cost_2years
           FROM anomalies a JOIN buildings b ON a.building_id = b.building_id GROUP BY 1, 2)
SELECT building_id, building_name, anomaly_count, total_cost_2years,
       CAST({_projection('total_cost_2years', 52, 2)} AS DECIMAL(38,2)) AS annual_projection_eur,
       CAST({_projection('total_cost_2years', 2600, 6)} AS DECIMAL(38,2)) AS portfolio_projection_eur
FROM t ORDER BY total_cost_2years DESC NULLS FIRST, building_id
"""


def anomaly_overlay(readings: DataFrame, incidents: DataFrame, n: int = 1000) -> DataFrame:
    """Each building's latest ``n`` readings, each marked with any recorded incident, oldest first.

    A reading with two incidents gives two rows, so the ``n`` latest joined
    rows always lie within the ``n`` latest readings: those are cut first (a
    per-group limit applied before the shuffle), and only they are joined.
    """
    latest = F.row_number().over(Window.partitionBy("building_id").orderBy(F.desc("timestamp"), F.desc("reading_id")))
    recent = (
        readings.where(F.col("building_id").isNotNull())
        .select("building_id", "reading_id", "timestamp", "energy_kwh")
        .withColumn("_rn", latest)
        .where(F.col("_rn") <= n)
        .drop("_rn")
    )
    marks = incidents.where(F.col("reading_id").isNotNull()).select("reading_id", "anomaly_id")
    joined = recent.join(marks, "reading_id", "left")
    order = Window.partitionBy("building_id").orderBy(F.desc("timestamp"), F.desc("reading_id"), F.desc_nulls_last("anomaly_id"))
    return (
        joined.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= n)
        .select(
            "building_id", "reading_id", "anomaly_id", "timestamp", F.col("energy_kwh").cast("double").alias("energy_kwh"),
            F.when(F.col("anomaly_id").isNotNull(), 1).otherwise(0).alias("is_anomaly"),
        )
        .orderBy("building_id", "timestamp", "reading_id", F.asc_nulls_first("anomaly_id"))
    )


ANOMALY_OVERLAY_SQL = """
SELECT building_id, reading_id, anomaly_id, timestamp, energy_kwh, is_anomaly FROM (
  SELECT r.building_id, r.reading_id, a.anomaly_id, r.timestamp, CAST(r.energy_kwh AS DOUBLE) AS energy_kwh,
         CAST(CASE WHEN a.anomaly_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly,
         ROW_NUMBER() OVER (PARTITION BY r.building_id ORDER BY r.timestamp DESC, r.reading_id DESC, a.anomaly_id DESC NULLS LAST) AS rn
  FROM energy_readings r LEFT JOIN anomalies a ON r.reading_id = a.reading_id
  WHERE r.building_id IS NOT NULL)
WHERE rn <= 1000 ORDER BY building_id, timestamp, reading_id, anomaly_id NULLS FIRST
"""


def flag_stability(flags: DataFrame, other: DataFrame) -> DataFrame:
    """Per building: scored readings, those flagged in ``flags``, and how many of these ``other`` flags too.

    Only flagged readings are joined, about one in a hundred.
    """
    again = other.where(F.col("anomaly") == -1).select("reading_id", F.lit(1).alias("_again"))
    kept = flags.where(F.col("anomaly") == -1).join(again, "reading_id").groupBy("building_id").agg(F.count("_again").alias("_kept"))
    counts = flags.where(F.col("anomaly").isNotNull()).groupBy("building_id").agg(
        F.count(F.lit(1)).alias("total_readings"), F.count_if(F.col("anomaly") == -1).alias("flagged")
    )
    still = F.coalesce(F.col("_kept"), F.lit(0))
    return counts.join(kept, "building_id", "left").select(
        "building_id", "total_readings", "flagged", still.cast("bigint").alias("still_flagged"),
        F.try_divide(still, F.col("flagged")).alias("stable_share"),
    )


def incident_overlap(flags: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per building: flagged readings, recorded incidents on scored readings, and how many of those fall on flagged ones.

    Several incidents on one reading count each.
    """
    recorded = incidents.where(F.col("reading_id").isNotNull()).groupBy("reading_id").agg(F.count(F.lit(1)).alias("_recorded"))
    marked = flags.where(F.col("anomaly").isNotNull()).join(recorded, "reading_id", "left")
    return (
        marked.groupBy("building_id")
        .agg(
            F.count_if(F.col("anomaly") == -1).alias("flagged_readings"),
            F.coalesce(F.sum("_recorded"), F.lit(0)).alias("recorded_incidents"),
            F.coalesce(F.sum(F.when(F.col("anomaly") == -1, F.col("_recorded"))), F.lit(0)).alias("recorded_and_flagged"),
        )
        .withColumn(
            "recorded_flagged_percent",
            ratio_percent(F.col("recorded_and_flagged").cast("decimal(20,0)"), F.col("recorded_incidents")).cast("double"),
        )
        .orderBy("building_id")
    )
