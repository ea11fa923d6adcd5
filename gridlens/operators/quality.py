"""Data quality and profiling of the portfolio tables.

Profiles always cover the whole table. Each profile is one or two
aggregations; per-column results are produced by unpivoting one wide
aggregate row, so a table is scanned once per profile, not once per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from gridlens import schemas
from gridlens.functions import dec
from gridlens.functions.quantiles import exact_quantiles

READING_MEASURES = ("energy_kwh", "demand_kw", "temperature_celsius", "humidity_percent")
OUTLIER_MEASURES = ("energy_kwh", "demand_kw", "temperature_celsius")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, largest first."""
    counts = [df.agg(F.lit(name.lower()).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    return _union(counts).orderBy(F.desc("row_count"), "table_name")


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in schemas.TABLES
) + "\nORDER BY row_count DESC, table_name"


def orphaned_readings(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Readings whose building id is NULL or unknown, as one count."""
    orphans = readings.select("building_id").join(buildings.select("building_id"), "building_id", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphaned_readings"))


ORPHANED_READINGS_SQL = """
SELECT COUNT(*) AS orphaned_readings FROM energy_readings r
WHERE r.building_id IS NULL OR NOT EXISTS (SELECT 1 FROM buildings b WHERE b.building_id = r.building_id)
"""


def reading_coverage(readings: DataFrame) -> DataFrame:
    """First and last reading, distinct building ids, rows and whole days elapsed."""
    return readings.agg(
        F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"),
        F.count_distinct("building_id").alias("total_buildings"),
        F.count(F.lit(1)).alias("total_readings"),
    ).withColumn("days_elapsed", F.expr("timestampdiff(DAY, first_reading, last_reading)").cast("bigint"))


READING_COVERAGE_SQL = """
SELECT MIN(timestamp) AS first_reading, MAX(timestamp) AS last_reading,
       COUNT(DISTINCT building_id) AS total_buildings, COUNT(*) AS total_readings,
       CAST(FLOOR(EPOCH(MAX(timestamp) - MIN(timestamp)) / 86400) AS BIGINT) AS days_elapsed
FROM energy_readings
"""


def table_overview(df: DataFrame) -> DataFrame:
    """Each column's position and type beside the table's row and column counts."""
    fields = df.schema.fields
    listing = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(fields)
    ])
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(listing), "row_count", F.lit(len(fields)).alias("column_count"))


def _missing(column: str, data_type) -> F.Column:
    isnull = F.col(column).isNull()
    if isinstance(data_type, (DoubleType, FloatType)):
        isnull = isnull | F.isnan(column)
    return F.count_if(isnull)


def missing_values(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """NULL (and NaN) count and percentage per column, most missing first."""
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[_missing(f.name, f.dataType).alias(f"_m{i}") for i, f in enumerate(fields)])
    listing = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing_count")) for i, f in enumerate(fields)])
    long = wide.select("_rows", F.inline(listing))
    if only_missing:
        long = long.where(F.col("missing_count") > 0)
    return long.select(
        "column_name", "missing_count",
        F.round(F.col("missing_count") * 100.0 / F.col("_rows"), 2).alias("missing_percent"),
    ).orderBy(F.desc("missing_count"), "column_name")


def _missing_sql() -> str:
    cols = schemas.schema("energy_readings").fieldNames()
    parts = [
        f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS missing_count, "
        f"ROUND((COUNT(*) - COUNT({c})) * 100.0 / COUNT(*), 2) AS missing_percent FROM energy_readings"
        for c in cols
    ]
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE missing_count > 0 ORDER BY missing_count DESC, column_name"


MISSING_VALUES_SQL = _missing_sql()


def duplicate_rows(df: DataFrame, subsets: Sequence[Sequence[str] | None] = (None, ("building_id", "timestamp"))) -> DataFrame:
    """Rows beyond the first of each group equal on the subset (NULLs equal); ``None`` means all columns.

    Rows are counted by a hash of the subset first; only those whose hash
    repeats are compared in full.
    """
    frames = []
    for subset in subsets:
        cols = list(subset) if subset else df.columns
        hashed = df.select(*cols).withColumn("_hash", F.xxhash64(*cols))
        hashes = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_c"))
        suspects = hashed.join(hashes.where("_c > 1").select("_hash"), "_hash", "left_semi")
        repeats = suspects.groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias("_more"))
        found = repeats.agg(F.coalesce(F.sum("_more"), F.lit(0)).alias("duplicate_count"), F.lit(0).alias("_rows"))
        rows = hashes.agg(F.lit(0).alias("duplicate_count"), F.sum("_c").alias("_rows"))
        label = "all_columns" if not subset else ",".join(cols)
        frames.append(found.unionByName(rows).agg(F.lit(label).alias("subset"), F.sum("duplicate_count").cast("bigint").alias("duplicate_count"), F.sum("_rows").alias("_rows")))
    return _union(frames).select(
        "subset", "duplicate_count",
        F.coalesce(F.round(F.try_divide(F.col("duplicate_count") * 100.0, F.col("_rows")), 2), F.lit(0.0)).alias("duplicate_percent"),
    )


def _duplicate_sql() -> str:
    cols = ", ".join(schemas.schema("energy_readings").fieldNames())
    def one(label, group):
        return (
            f"SELECT '{label}' AS subset, CAST(COALESCE(SUM(c - 1), 0) AS BIGINT) AS duplicate_count, "
            f"ROUND(COALESCE(SUM(c - 1), 0) * 100.0 / SUM(c), 2) AS duplicate_percent "
            f"FROM (SELECT COUNT(*) AS c FROM energy_readings GROUP BY {group})"
        )
    return one("all_columns", cols) + "\nUNION ALL\n" + one("building_id,timestamp", "building_id, timestamp")


DUPLICATE_ROWS_SQL = _duplicate_sql()


def _long_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``measure, _v`` rows: every measure of every row as a double, so all measures share one scan and one plan."""
    return df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("_v")) for c in columns])).alias("_m")
    ).select("_m.measure", "_m._v")


def _quartiles(long: DataFrame, probabilities: Sequence[float], exact: bool) -> DataFrame:
    """Per measure: the quartile columns ``q0..`` (exact by order statistics, or from the sketch)."""
    if exact:
        return exact_quantiles(long, "_v", probabilities, ["measure"]).drop("n")
    sketch = F.percentile_approx("_v", list(probabilities), 10000)
    return long.groupBy("measure").agg(sketch.alias("_q")).select(
        "measure", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probabilities))]
    )


def _in_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per measure in the order of ``columns``, also for measures that ``df`` has no row of."""
    names = df.sparkSession.range(1).select(F.posexplode(F.array(*[F.lit(c) for c in columns])).alias("_place", "measure"))
    return names.join(df, "measure", "left").orderBy("_place").select(df.columns)


def describe_numeric(df: DataFrame, columns: Sequence[str] = READING_MEASURES, exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per measure, as doubles.

    All measures are unpivoted into one ``measure, value`` frame, so the
    table is scanned once and each statistic is one grouped aggregation.
    ``exact=True`` interpolates between order statistics; ``exact=False``
    reports sketch quartiles (``percentile_approx``) whose rank error is at
    most ``count / 10000``, for tables where exact ranking is too costly.
    """
    long = _long_measures(df, columns)
    moments = long.groupBy("measure").agg(
        F.count("_v").alias("count"), F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"), F.max("_v").alias("max"),
    )
    q = _quartiles(long, [0.25, 0.5, 0.75], exact)
    out = moments.join(q, "measure", "left").select(
        "measure", "count", "mean", "std", "min", F.col("q0").alias("q25"), F.col("q1").alias("q50"),
        F.col("q2").alias("q75"), "max",
    )
    return _in_order(out, columns).withColumn("count", F.coalesce("count", F.lit(0).cast("bigint")))


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS measure, COUNT({c}) AS count, AVG(CAST({c} AS DOUBLE)) AS mean, "
    f"STDDEV_SAMP(CAST({c} AS DOUBLE)) AS std, CAST(MIN({c}) AS DOUBLE) AS min, "
    f"QUANTILE_CONT(CAST({c} AS DOUBLE), 0.25) AS q25, QUANTILE_CONT(CAST({c} AS DOUBLE), 0.5) AS q50, "
    f"QUANTILE_CONT(CAST({c} AS DOUBLE), 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max FROM energy_readings"
    for c in READING_MEASURES
)


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str] = OUTLIER_MEASURES,
    k: float = 1.5,
    exact: bool = True,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Bounds ``Q1 − k·IQR`` and ``Q3 + k·IQR`` and the count of values strictly outside, per measure.

    The per-measure bounds (a few rows) are joined back to the unpivoted
    values for one counting pass over all measures. ``quartiles`` (columns
    ``measure, q25, q75``, e.g. a stored ``describe_numeric`` result) skips
    computing them again.
    """
    long = _long_measures(df, columns)
    if quartiles is None:
        q = _quartiles(long, [0.25, 0.75], exact).select("measure", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    else:
        q = quartiles.where(F.col("measure").isin(list(columns))).select("measure", F.col("q25").alias("q1"), F.col("q75").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    bounds = q.select("measure", "q1", "q3", (F.col("q1") - F.lit(k) * iqr).alias("lower_bound"), (F.col("q3") + F.lit(k) * iqr).alias("upper_bound"))
    counted = (
        long.where(F.col("_v").isNotNull())
        .join(F.broadcast(bounds.select("measure", "lower_bound", "upper_bound")), "measure")
        .groupBy("measure")
        .agg(F.count_if((F.col("_v") < F.col("lower_bound")) | (F.col("_v") > F.col("upper_bound"))).alias("outlier_count"))
    )
    out = bounds.join(counted, "measure", "left").select(
        "measure", "q1", "q3", "lower_bound", "upper_bound", "outlier_count"
    )
    return _in_order(out, columns).withColumn("outlier_count", F.coalesce("outlier_count", F.lit(0).cast("bigint")))


IQR_OUTLIERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS measure, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
       (SELECT COUNT(*) FROM energy_readings WHERE CAST({c} AS DOUBLE) < q1 - 1.5 * (q3 - q1)
                                             OR CAST({c} AS DOUBLE) > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM (SELECT QUANTILE_CONT(CAST({c} AS DOUBLE), 0.25) AS q1, QUANTILE_CONT(CAST({c} AS DOUBLE), 0.75) AS q3 FROM energy_readings)"""
    for c in OUTLIER_MEASURES
)


def quality_flag_counts(readings: DataFrame) -> DataFrame:
    """Readings per exact quality flag value, most common first; NULL flags left out."""
    return (
        readings.where(F.col("quality_flag").isNotNull())
        .groupBy("quality_flag")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "quality_flag")
    )


QUALITY_FLAG_COUNTS_SQL = """
SELECT quality_flag, COUNT(*) AS count FROM energy_readings WHERE quality_flag IS NOT NULL
GROUP BY 1 ORDER BY count DESC, quality_flag
"""


def energy_histogram(readings: DataFrame, bins: int = 50, column: str = "energy_kwh") -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins kept.

    A constant column is widened by 0.5 each way. Bins are decided in decimals
    (of up to six places), so a value on an edge opens its bin. The one-row
    range is broadcast; only per-bin counts are shuffled.
    """
    v = F.col(column).cast("decimal(20,6)")
    values = readings.select(v.alias("_v")).where(F.col("_v").isNotNull())
    rng = values.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0")).where(F.col("_lo0").isNotNull())
    rng = rng.select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - dec("0.5")).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + dec("0.5")).otherwise(F.col("_hi0")).alias("_hi"),
    )
    position = F.call_function("div", (F.col("_v") - F.col("_lo")) * F.lit(bins), F.col("_hi") - F.col("_lo"))
    bin_of = F.least(position.cast("int") + 1, F.lit(bins))
    counts = values.crossJoin(F.broadcast(rng)).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    low, high = F.col("_lo").cast("double"), F.col("_hi").cast("double")
    width = (high - low) / F.lit(bins)
    grid = rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (low + (F.col("bin") - 1) * width).alias("bin_start"),
            (low + F.col("bin") * width).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


ENERGY_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(energy_kwh * 1000 AS BIGINT) AS v FROM energy_readings WHERE energy_kwh IS NOT NULL),
r0 AS (SELECT MIN(v) AS lo0, MAX(v) AS hi0 FROM v HAVING MIN(v) IS NOT NULL),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 500 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 500 ELSE hi0 END AS hi FROM r0),
c AS (SELECT LEAST(CAST((v.v - r.lo) * 50 // (r.hi - r.lo) AS INTEGER) + 1, 50) AS bin, COUNT(*) AS n FROM v, r GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin, lo / 1000 AS lo, hi / 1000 AS hi FROM r, range(1, 51))
SELECT g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 50) AS bin_start, g.lo + g.bin * ((g.hi - g.lo) / 50) AS bin_end,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.bin = c.bin ORDER BY g.bin
"""


def exploration_summary(readings: DataFrame) -> DataFrame:
    """One row: distinct building ids, rows, peak hour with its mean, and the energy–temperature correlation."""
    from gridlens.operators.consumption import hourly_profile, peak_hour, temperature_correlation

    counts = readings.agg(F.count_distinct("building_id").alias("total_buildings"), F.count(F.lit(1)).alias("total_readings"))
    peak = peak_hour(hourly_profile(readings)).select(F.col("hour").alias("peak_hour"), F.col("mean_kwh").alias("peak_hour_mean_kwh"))
    corr = temperature_correlation(readings).select(F.col("correlation").alias("energy_temperature_correlation"))
    peak_or_null = counts.crossJoin(corr).join(peak, F.lit(True), "left")
    return peak_or_null.select("total_buildings", "total_readings", "peak_hour", "peak_hour_mean_kwh", "energy_temperature_correlation")


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows breaking each declared rule: primary key, NOT NULL, foreign key and maximum length.

    Per table, the NULL-key, NOT NULL and length checks share one aggregation;
    repeated keys are counted by a grouped count of the key column alone, and
    foreign keys by anti joins on the key columns alone.
    """
    frames = []
    for table in schemas.TABLES:
        df = tables[table]
        pk = schemas.primary_key(table)
        checks = [("primary_key", pk, F.count_if(F.col(pk).isNull()))]
        checks += [("not_null", c, F.count_if(F.col(c).isNull())) for t, c in schemas.NOT_NULL_RULES if t == table]
        checks += [("max_length", c, F.count_if(F.length(c) > limit)) for t, c, limit in schemas.MAX_LENGTH_RULES if t == table]
        wide = df.agg(*[expr.alias(f"_c{i}") for i, (_, _, expr) in enumerate(checks)])
        listing = F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_c{i}").cast("bigint").alias("violations"))
            for i, (rule, col, _) in enumerate(checks)
        ])
        per_rule = wide.select(F.lit(table).alias("table_name"), F.inline(listing))
        repeats = (
            df.where(F.col(pk).isNotNull()).groupBy(pk).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("_r"))
        )
        per_rule = per_rule.crossJoin(repeats).select(
            "table_name", "rule", "column_name",
            F.when(F.col("rule") == "primary_key", F.col("violations") + F.col("_r")).otherwise(F.col("violations")).alias("violations"),
        )
        frames.append(per_rule)
    references = [(t, "building_id", "buildings") for t in schemas.TABLES if t != "buildings"]
    references.append(("anomalies", "reading_id", "energy_readings"))
    for table, column, parent in references:
        parent_key = schemas.primary_key(parent)
        child = tables[table].select(F.col(column).alias("_k")).where(F.col("_k").isNotNull())
        missing = child.join(tables[parent].select(F.col(parent_key).alias("_k")), "_k", "left_anti")
        frames.append(missing.agg(
            F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(column).alias("column_name"),
            F.count(F.lit(1)).alias("violations"),
        ))
    return _union(frames)


def _constraint_sql() -> str:
    parts = []
    for table in schemas.TABLES:
        pk = schemas.primary_key(table)
        parts.append(
            f"SELECT '{table}' AS table_name, 'primary_key' AS rule, '{pk}' AS column_name, "
            f"CAST((SELECT COUNT(*) FROM {table} WHERE {pk} IS NULL) + "
            f"(SELECT COALESCE(SUM(c - 1), 0) FROM (SELECT COUNT(*) AS c FROM {table} WHERE {pk} IS NOT NULL GROUP BY {pk})) AS BIGINT) AS violations"
        )
        for t, c in schemas.NOT_NULL_RULES:
            if t == table:
                parts.append(f"SELECT '{table}', 'not_null', '{c}', COUNT(*) - COUNT({c}) FROM {table}")
        for t, c, limit in schemas.MAX_LENGTH_RULES:
            if t == table:
                parts.append(f"SELECT '{table}', 'max_length', '{c}', COUNT(*) FILTER (WHERE LENGTH({c}) > {limit}) FROM {table}")
    for table in schemas.TABLES:
        if table != "buildings":
            parts.append(
                f"SELECT '{table}', 'foreign_key', 'building_id', COUNT(*) FROM {table} x WHERE x.building_id IS NOT NULL "
                f"AND NOT EXISTS (SELECT 1 FROM buildings b WHERE b.building_id = x.building_id)"
            )
    parts.append(
        "SELECT 'anomalies', 'foreign_key', 'reading_id', COUNT(*) FROM anomalies a WHERE a.reading_id IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM energy_readings r WHERE r.reading_id = a.reading_id)"
    )
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _constraint_sql()
