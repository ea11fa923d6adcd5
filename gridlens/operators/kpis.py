"""Efficiency KPIs per building: load factor, peak demand, energy use intensity,
the composite ranking and the portfolio summary of the KPIs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import Tariff, dec, exact_quotient, money, ratio_percent

DEFAULT_TARIFF = Tariff()


def _exceeds(total: Column, divisor: Column, share: str) -> Column:
    """``total / divisor > share`` decided exactly, for either sign of the divisor."""
    bound = divisor * dec(share)
    return ((divisor > 0) & (total > bound)) | ((divisor < 0) & (total < bound))


#: What the KPIs need of the readings: exact measures that can be added up over parts of the readings.
TOTALS = {
    "readings": F.sum, "energy_kwh": F.sum, "demand_readings": F.sum, "demand_sum_kw": F.sum, "max_demand_kw": F.max,
}


def reading_totals(readings: DataFrame, *keys: str) -> DataFrame:
    """The ``TOTALS`` of the readings for each value of ``keys`` (``building_id`` if none is named)."""
    return readings.groupBy(*(keys or ("building_id",))).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("energy_kwh").cast("decimal(38,3)").alias("energy_kwh"),
        F.count("demand_kw").alias("demand_readings"),
        F.sum("demand_kw").cast("decimal(38,3)").alias("demand_sum_kw"),
        F.max("demand_kw").alias("max_demand_kw"),
    )


def merged_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Totals of parts of the readings added up for each value of ``keys``."""
    types = dict(totals.dtypes)
    return totals.groupBy(*keys).agg(*[merge(name).cast(types[name]).alias(name) for name, merge in TOTALS.items()])


def load_factor(readings: DataFrame, buildings: DataFrame, interval_hours: str = "0.25") -> DataFrame:
    """``load_factor_of`` the readings' totals."""
    return load_factor_of(reading_totals(readings), buildings, interval_hours)


def load_factor_of(totals: DataFrame, buildings: DataFrame, interval_hours: str = "0.25") -> DataFrame:
    """Load factor = kWh / (peak kW × intervals × interval length), with a rating; worst first.

    Every row counts as an interval, NULL energy and repeats included. The
    rating compares the exact ratio: above 0.6 Efficient, above 0.4 Average,
    otherwise (NULL ratio included) Inefficient.
    """
    per_building = totals.select(
        "building_id", F.col("energy_kwh").alias("total"), F.col("max_demand_kw").alias("peak"), F.col("demand_sum_kw").alias("demand"),
        F.col("demand_readings").alias("demands"), F.col("readings").alias("total_intervals"),
    )
    hours = F.col("total_intervals") * dec(interval_hours)
    divisor = F.col("peak") * hours
    rating = (
        F.when(_exceeds(F.col("total"), divisor, "0.6"), "Efficient")
        .when(_exceeds(F.col("total"), divisor, "0.4"), "Average")
        .otherwise("Inefficient")
    )
    return (
        per_building.join(buildings.select("building_id", "building_name"), "building_id")
        .select(
            "building_id", "building_name",
            money(F.col("total")).alias("total_kwh"),
            money(F.col("peak")).alias("peak_demand"),
            exact_quotient(F.col("demand"), F.col("demands")).alias("avg_demand"),
            "total_intervals",
            F.round(hours, 0).cast("decimal(38,0)").alias("total_hours"),
            ratio_percent(F.col("total"), divisor).alias("load_factor_percent"),
            rating.alias("efficiency_rating"),
        )
        .orderBy(F.asc_nulls_last("load_factor_percent"), "building_id")
    )


def _duck_round_half_up(num: str, den: str, scale: int) -> str:
    # Half-up rounding of num / den to `scale` places using exact integers (num, den integer expressions).
    f = 10**scale
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"WHEN (({num}) >= 0) = (({den}) > 0) THEN CAST((2 * ABS({num}) * {f} + ABS({den})) // (2 * ABS({den})) AS DECIMAL(38,0)) / {f} "
        f"ELSE -CAST((2 * ABS({num}) * {f} + ABS({den})) // (2 * ABS({den})) AS DECIMAL(38,0)) / {f} END"
    )


_LF_NUM = "CAST(SUM(r.energy_kwh) * 1000 AS HUGEINT) * 10000"
_LF_DEN = "CAST(MAX(r.demand_kw) * 1000 AS HUGEINT) * COUNT(*) * 25"
_AVG_NUM = "CAST(SUM(r.demand_kw) * 1000 AS HUGEINT)"
_AVG_DEN = "CAST(COUNT(r.demand_kw) * 1000 AS HUGEINT)"

LOAD_FACTOR_SQL = f"""
SELECT b.building_id, b.building_name,
       CAST(ROUND(SUM(r.energy_kwh), 2) AS DECIMAL(38,2)) AS total_kwh,
       CAST(ROUND(MAX(r.demand_kw), 2) AS DECIMAL(38,2)) AS peak_demand,
       CAST({_duck_round_half_up(_AVG_NUM, _AVG_DEN, 2)} AS DECIMAL(38,2)) AS avg_demand,
       COUNT(*) AS total_intervals,
       CAST(ROUND(COUNT(*) * 0.25, 0) AS DECIMAL(38,0)) AS total_hours,
       CAST({_duck_round_half_up(_LF_NUM, _LF_DEN, 2)} AS DECIMAL(38,2)) AS load_factor_percent,
       CASE WHEN SUM(r.energy_kwh) / NULLIF(MAX(r.demand_kw) * COUNT(*) * 0.25, 0) > 0.6 THEN 'Efficient'
            WHEN SUM(r.energy_kwh) / NULLIF(MAX(r.demand_kw) * COUNT(*) * 0.25, 0) > 0.4 THEN 'Average'
            ELSE 'Inefficient' END AS efficiency_rating
FROM energy_readings r JOIN buildings b ON r.building_id = b.building_id
GROUP BY b.building_id, b.building_name
ORDER BY load_factor_percent ASC NULLS LAST, b.building_id
"""


def building_peak_demand(readings: DataFrame, buildings: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """``building_peak_demand_of`` the readings' totals."""
    return building_peak_demand_of(reading_totals(readings), buildings, tariff)


def building_peak_demand_of(totals: DataFrame, buildings: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Highest metered demand per building and its cost at the monthly demand rate."""
    return (
        totals.select("building_id", "max_demand_kw").join(buildings.select("building_id", "building_name"), "building_id")
        .select(
            "building_id", "building_name", "max_demand_kw",
            money(F.col("max_demand_kw")).alias("peak_demand_kw"),
            money(F.col("max_demand_kw") * dec(tariff.demand_rate_per_kw)).alias("peak_demand_cost_eur"),
        )
        .orderBy(F.desc_nulls_first("max_demand_kw"), "building_id")
    )


BUILDING_PEAK_DEMAND_SQL = """
SELECT b.building_id, b.building_name, MAX(r.demand_kw) AS max_demand_kw,
       CAST(ROUND(MAX(r.demand_kw), 2) AS DECIMAL(38,2)) AS peak_demand_kw,
       CAST(ROUND(MAX(r.demand_kw) * 15.00, 2) AS DECIMAL(38,2)) AS peak_demand_cost_eur
FROM energy_readings r JOIN buildings b ON r.building_id = b.building_id
GROUP BY b.building_id, b.building_name
ORDER BY max_demand_kw DESC NULLS FIRST, b.building_id
"""


def energy_use_intensity(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """``energy_use_intensity_of`` the readings' totals."""
    return energy_use_intensity_of(reading_totals(readings), buildings)


def energy_use_intensity_of(totals: DataFrame, buildings: DataFrame) -> DataFrame:
    """All recorded kWh per m² of floor area (not annualised); NULL for a NULL or zero area."""
    return (
        totals.select("building_id", F.col("energy_kwh").alias("kwh")).join(
            buildings.select("building_id", "building_name", "building_type", "floor_area_m2"), "building_id"
        )
        .select(
            "building_id", "building_name", "building_type", "floor_area_m2",
            money(F.col("kwh")).alias("total_kwh"),
            exact_quotient(F.col("kwh"), F.col("floor_area_m2")).alias("eui_kwh_per_m2"),
        )
        .orderBy(F.desc_nulls_first("eui_kwh_per_m2"), "building_id")
    )


_EUI_NUM = "CAST(SUM(r.energy_kwh) * 1000 AS HUGEINT) * 100"
_EUI_DEN = "CAST(b.floor_area_m2 * 100 AS HUGEINT) * 1000"

ENERGY_USE_INTENSITY_SQL = f"""
SELECT b.building_id, b.building_name, b.building_type, b.floor_area_m2,
       CAST(ROUND(SUM(r.energy_kwh), 2) AS DECIMAL(38,2)) AS total_kwh,
       CAST({_duck_round_half_up(_EUI_NUM, _EUI_DEN, 2)} AS DECIMAL(38,2)) AS eui_kwh_per_m2
FROM energy_readings r JOIN buildings b ON r.building_id = b.building_id
GROUP BY b.building_id, b.building_name, b.building_type, b.floor_area_m2
ORDER BY eui_kwh_per_m2 DESC NULLS FIRST, b.building_id
"""


@dataclass(frozen=True)
class CompositeWeights:
    """Weights of the composite score; inputs are used unnormalised."""

    load_factor: float = 0.3
    eui: float = 0.3
    peak_demand: float = 0.2
    demand_share: float = 0.2


def composite_ranking(
    load_factors: DataFrame,
    intensities: DataFrame,
    peak_demands: DataFrame,
    demand_shares: DataFrame,
    weights: CompositeWeights = CompositeWeights(),
) -> DataFrame:
    """Weighted score of the four rounded KPIs; rank 1..n by ascending score, NULL scores last.

    Every input holds one row per building, so the final global rank orders
    one row per building, never readings.
    """
    joined = (
        load_factors.select("building_id", "building_name", F.col("load_factor_percent").cast("double"))
        .join(intensities.select("building_id", F.col("eui_kwh_per_m2").cast("double")), "building_id")
        .join(peak_demands.select("building_id", F.col("peak_demand_kw").cast("double")), "building_id")
        .join(demand_shares.select("building_id", F.col("demand_percentage").cast("double")), "building_id")
    )
    score = (
        F.lit(weights.load_factor) * F.col("load_factor_percent")
        + F.lit(weights.eui) * F.col("eui_kwh_per_m2")
        + F.lit(weights.peak_demand) * F.col("peak_demand_kw")
        + F.lit(weights.demand_share) * F.col("demand_percentage")
    )
    scored = joined.withColumn("composite_score", score)
    order = Window.orderBy(F.asc_nulls_last("composite_score"), "building_id")
    return scored.select(
        F.row_number().over(order).alias("rank"),
        "building_id", "building_name", "load_factor_percent", "eui_kwh_per_m2", "peak_demand_kw",
        "demand_percentage", "composite_score",
    ).orderBy("rank")


def kpi_summary(
    intensities: DataFrame, peak_demands: DataFrame, load_factors: DataFrame, demand_shares: DataFrame
) -> DataFrame:
    """Minimum, maximum and mean of each KPI over its own rows, rounded to 2."""

    def one(df: DataFrame, column: str) -> DataFrame:
        value = F.col(column)
        return df.agg(
            F.lit(column).alias("kpi"),
            F.round(F.min(value), 2).cast("double").alias("min_value"),
            F.round(F.max(value), 2).cast("double").alias("max_value"),
            exact_quotient(F.sum(value), F.count(value)).cast("double").alias("avg_value"),
        )

    return (
        one(intensities, "eui_kwh_per_m2")
        .unionByName(one(peak_demands, "peak_demand_kw"))
        .unionByName(one(load_factors, "load_factor_percent"))
        .unionByName(one(demand_shares, "demand_percentage"))
    )


def _composite_sql() -> str:
    from gridlens.operators.billing import DEMAND_SHARE_ALL_TIME_SQL

    return f"""
WITH lf AS ({LOAD_FACTOR_SQL}), eui AS ({ENERGY_USE_INTENSITY_SQL}), pk AS ({BUILDING_PEAK_DEMAND_SQL}),
ds AS ({DEMAND_SHARE_ALL_TIME_SQL}),
j AS (SELECT lf.building_id, lf.building_name, CAST(lf.load_factor_percent AS DOUBLE) AS load_factor_percent,
             CAST(eui.eui_kwh_per_m2 AS DOUBLE) AS eui_kwh_per_m2, CAST(pk.peak_demand_kw AS DOUBLE) AS peak_demand_kw,
             CAST(ds.demand_percentage AS DOUBLE) AS demand_percentage
      FROM lf JOIN eui ON lf.building_id = eui.building_id JOIN pk ON lf.building_id = pk.building_id
           JOIN ds ON lf.building_id = ds.building_id),
s AS (SELECT *, 0.3 * load_factor_percent + 0.3 * eui_kwh_per_m2 + 0.2 * peak_demand_kw
                + 0.2 * demand_percentage AS composite_score FROM j)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY composite_score ASC NULLS LAST, building_id) AS INTEGER) AS rank,
       building_id, building_name, load_factor_percent, eui_kwh_per_m2, peak_demand_kw, demand_percentage,
       composite_score
FROM s ORDER BY rank
"""


def _kpi_summary_sql() -> str:
    from gridlens.operators.billing import DEMAND_SHARE_ALL_TIME_SQL

    parts = [
        ("eui_kwh_per_m2", ENERGY_USE_INTENSITY_SQL),
        ("peak_demand_kw", BUILDING_PEAK_DEMAND_SQL),
        ("load_factor_percent", LOAD_FACTOR_SQL),
        ("demand_percentage", DEMAND_SHARE_ALL_TIME_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{kpi}' AS kpi, ROUND(MIN(CAST({kpi} AS DOUBLE)), 2) AS min_value, "
        f"ROUND(MAX(CAST({kpi} AS DOUBLE)), 2) AS max_value, "
        f"CAST({_duck_round_half_up(f'CAST(SUM({kpi}) * 100 AS HUGEINT)', f'CAST(COUNT({kpi}) * 100 AS HUGEINT)', 2)} AS DOUBLE) AS avg_value "
        f"FROM ({sql})"
        for kpi, sql in parts
    )


COMPOSITE_RANKING_SQL = _composite_sql()
KPI_SUMMARY_SQL = _kpi_summary_sql()
