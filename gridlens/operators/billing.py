"""Billing at the flat portfolio tariff: demand charges from recorded peak events,
energy cost from metered readings, yearly bills and demand shares.

Money stays decimal throughout; each bill part is rounded to cents before the
parts are added, and the sum is rounded again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import Tariff, dec, money, ratio_percent
from gridlens.operators.cleaning import CLEAN_READINGS_SQL

DEFAULT_TARIFF = Tariff()


def monthly_peaks(peaks: DataFrame) -> DataFrame:
    """Highest event demand per building and calendar month; NULL ids or dates form their own groups."""
    return peaks.groupBy(
        "building_id", F.year("peak_date").alias("year"), F.month("peak_date").alias("month")
    ).agg(F.max("demand_kw").alias("monthly_max_demand_kw"))


MONTHLY_PEAKS_SQL = """
SELECT building_id, CAST(YEAR(peak_date) AS INTEGER) AS year, CAST(MONTH(peak_date) AS INTEGER) AS month,
       MAX(demand_kw) AS monthly_max_demand_kw
FROM peak_demand GROUP BY 1, 2, 3
"""


def monthly_demand_charges(
    peaks: DataFrame, tariff: Tariff = DEFAULT_TARIFF, building_ids: Iterable[int] | None = None
) -> DataFrame:
    """Monthly demand charge per building, with the sum over all its months on each row.

    The running total is a window partitioned by building, so no single task
    sees more than one building's months.
    """
    monthly = monthly_peaks(peaks).where(F.col("building_id").isNotNull())
    if building_ids is not None:
        monthly = monthly.where(F.col("building_id").isin([int(b) for b in building_ids]))
    charge = F.col("monthly_max_demand_kw") * dec(tariff.demand_rate_per_kw)
    per_building = Window.partitionBy("building_id")
    return monthly.select(
        "building_id",
        F.when(F.col("year").isNotNull(), F.format_string("%04d-%02d", "year", "month")).alias("month"),
        money(F.col("monthly_max_demand_kw")).alias("monthly_peak_kw"),
        money(charge).alias("monthly_demand_charge_eur"),
        money(F.sum(charge).over(per_building)).alias("annual_demand_charge_eur"),
    ).orderBy("building_id", F.asc_nulls_last("month"))


MONTHLY_DEMAND_CHARGES_SQL = """
SELECT building_id,
       CASE WHEN year IS NULL THEN NULL ELSE printf('%04d-%02d', year, month) END AS month,
       CAST(ROUND(monthly_max_demand_kw, 2) AS DECIMAL(38,2)) AS monthly_peak_kw,
       CAST(ROUND(monthly_max_demand_kw * 15.00, 2) AS DECIMAL(38,2)) AS monthly_demand_charge_eur,
       CAST(ROUND(SUM(monthly_max_demand_kw * 15.00) OVER (PARTITION BY building_id), 2) AS DECIMAL(38,2))
           AS annual_demand_charge_eur
FROM (""" + MONTHLY_PEAKS_SQL + """) WHERE building_id IS NOT NULL
ORDER BY building_id, month
"""


def annual_demand_charges(peaks: DataFrame, buildings: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Yearly sum of monthly peak × rate per building, with the number of months that had peaks."""
    monthly = monthly_peaks(peaks).join(buildings.select("building_id", "building_name"), "building_id")
    return (
        monthly.groupBy("building_id", "building_name", "year")
        .agg(
            F.count(F.lit(1)).alias("months_with_peaks"),
            money(F.sum(F.col("monthly_max_demand_kw") * dec(tariff.demand_rate_per_kw))).alias(
                "annual_demand_charge_eur"
            ),
        )
        .orderBy(F.desc_nulls_first("annual_demand_charge_eur"), "building_id", "year")
    )


ANNUAL_DEMAND_CHARGES_SQL = """
SELECT m.building_id, b.building_name, m.year, COUNT(*) AS months_with_peaks,
       CAST(ROUND(SUM(m.monthly_max_demand_kw * 15.00), 2) AS DECIMAL(38,2)) AS annual_demand_charge_eur
FROM (""" + MONTHLY_PEAKS_SQL + """) m JOIN buildings b ON m.building_id = b.building_id
GROUP BY 1, 2, 3 ORDER BY annual_demand_charge_eur DESC NULLS FIRST, 1, 3
"""


def demand_charge_yoy(peaks: DataFrame, buildings: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Each year's demand charge beside the building's previous recorded year and the change in percent."""
    annual = annual_demand_charges(peaks, buildings, tariff)
    previous = F.lag("annual_demand_charge_eur").over(
        Window.partitionBy("building_id").orderBy(F.asc_nulls_last("year"))
    )
    with_prev = annual.withColumn("previous_year", previous)
    change = F.col("annual_demand_charge_eur") - F.col("previous_year")
    return with_prev.select(
        "building_id", "building_name", "year", "annual_demand_charge_eur", "previous_year",
        ratio_percent(change, F.col("previous_year")).cast("decimal(38,2)").alias("yoy_change_percent"),
    ).orderBy(F.desc_nulls_first("annual_demand_charge_eur"), "building_id", "year")


DEMAND_CHARGE_YOY_SQL = """
WITH a AS (""" + ANNUAL_DEMAND_CHARGES_SQL + """),
l AS (SELECT *, LAG(annual_demand_charge_eur) OVER (PARTITION BY building_id ORDER BY year NULLS LAST)
             AS previous_year FROM a)
SELECT building_id, building_name, year, annual_demand_charge_eur, previous_year,
       CAST(ROUND((annual_demand_charge_eur - previous_year) * 100 / NULLIF(previous_year, 0), 2)
            AS DECIMAL(38,2)) AS yoy_change_percent
FROM l ORDER BY annual_demand_charge_eur DESC NULLS FIRST, building_id, year
"""


def annual_energy_cost(readings: DataFrame, buildings: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Energy cost per building and calendar year: yearly kWh × flat price, rounded to cents."""
    yearly = readings.groupBy("building_id", F.year("timestamp").alias("year")).agg(
        F.sum("energy_kwh").alias("kwh")
    )
    return yearly.join(buildings.select("building_id", "building_name"), "building_id").select(
        "building_id", "building_name", "year",
        money(F.col("kwh") * dec(tariff.energy_price_per_kwh)).alias("energy_cost_eur"),
    )


ANNUAL_ENERGY_COST_SQL = """
SELECT b.building_id, b.building_name, CAST(YEAR(r.timestamp) AS INTEGER) AS year,
       CAST(ROUND(SUM(r.energy_kwh) * 0.12, 2) AS DECIMAL(38,2)) AS energy_cost_eur
FROM energy_readings r JOIN buildings b ON r.building_id = b.building_id
GROUP BY 1, 2, 3
"""


def annual_bill(
    readings: DataFrame, peaks: DataFrame, buildings: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Yearly bill: energy cost + demand charges + fixed fee, for building-years that have both."""
    energy = annual_energy_cost(readings, buildings, tariff)
    demand = annual_demand_charges(peaks, buildings, tariff).select(
        "building_id", "year", F.col("annual_demand_charge_eur").alias("demand_charge_eur")
    )
    fee = dec(tariff.fixed_fee_per_year)
    return energy.join(demand, ["building_id", "year"]).select(
        "building_id", "building_name", "year", "energy_cost_eur", "demand_charge_eur",
        fee.cast("decimal(38,2)").alias("fixed_fees_eur"),
        money(F.col("energy_cost_eur") + F.col("demand_charge_eur") + fee).alias("total_annual_bill_eur"),
    ).orderBy(F.desc_nulls_first("total_annual_bill_eur"), "building_id", "year")


ANNUAL_BILL_SQL = """
WITH e AS (""" + ANNUAL_ENERGY_COST_SQL + """),
d AS (""" + ANNUAL_DEMAND_CHARGES_SQL + """)
SELECT e.building_id, e.building_name, e.year, e.energy_cost_eur, d.annual_demand_charge_eur AS demand_charge_eur,
       CAST(912.50 AS DECIMAL(38,2)) AS fixed_fees_eur,
       CAST(ROUND(e.energy_cost_eur + d.annual_demand_charge_eur + 912.50, 2) AS DECIMAL(38,2)) AS total_annual_bill_eur
FROM e JOIN d ON e.building_id = d.building_id AND e.year = d.year
ORDER BY total_annual_bill_eur DESC NULLS FIRST, e.building_id, e.year
"""


def demand_share(
    readings: DataFrame, peaks: DataFrame, buildings: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Share of each yearly bill that comes from demand charges."""
    bill = annual_bill(readings, peaks, buildings, tariff)
    total = F.col("energy_cost_eur") + F.col("demand_charge_eur") + dec(tariff.fixed_fee_per_year)
    return bill.select(
        "building_id", "building_name", "year", "energy_cost_eur", "demand_charge_eur",
        money(total).alias("total_bill_eur"),
        ratio_percent(F.col("demand_charge_eur"), total).cast("decimal(38,2)").alias("demand_percentage_of_bill"),
    ).orderBy(F.desc_nulls_first("demand_percentage_of_bill"), "building_id", "year")


DEMAND_SHARE_SQL = """
WITH bill AS (""" + ANNUAL_BILL_SQL + """)
SELECT building_id, building_name, year, energy_cost_eur, demand_charge_eur,
       CAST(ROUND(energy_cost_eur + demand_charge_eur + 912.50, 2) AS DECIMAL(38,2)) AS total_bill_eur,
       CAST(ROUND(demand_charge_eur * 100 / NULLIF(energy_cost_eur + demand_charge_eur + 912.50, 0), 2)
            AS DECIMAL(38,2)) AS demand_percentage_of_bill
FROM bill ORDER BY demand_percentage_of_bill DESC NULLS FIRST, building_id, year
"""


def demand_share_all_time(
    readings: DataFrame, peaks: DataFrame, buildings: DataFrame, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """``demand_share_of`` each building's total energy."""
    return demand_share_of(readings.groupBy("building_id").agg(F.sum("energy_kwh").alias("energy_kwh")), peaks, buildings, tariff)


def demand_share_of(totals: DataFrame, peaks: DataFrame, buildings: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """All-history energy cost, one all-time peak charge and one fixed fee per building, with the demand share."""
    energy = (
        totals.select("building_id", F.col("energy_kwh").alias("kwh"))
        .join(buildings.select("building_id", "building_name"), "building_id")
        .select("building_id", "building_name", money(F.col("kwh") * dec(tariff.energy_price_per_kwh)).alias("energy_cost_eur"))
    )
    demand = peaks.groupBy("building_id").agg(
        money(F.max("demand_kw") * dec(tariff.demand_rate_per_kw)).alias("demand_charge_eur")
    )
    total = F.col("energy_cost_eur") + F.col("demand_charge_eur") + dec(tariff.fixed_fee_per_year)
    return energy.join(demand, "building_id").select(
        "building_id", "building_name", "energy_cost_eur", "demand_charge_eur",
        money(total).alias("total_bill_eur"),
        ratio_percent(F.col("demand_charge_eur"), total).cast("decimal(38,2)").alias("demand_percentage"),
    ).orderBy(F.desc_nulls_first("demand_percentage"), "building_id")


DEMAND_SHARE_ALL_TIME_SQL = """
WITH e AS (SELECT b.building_id, b.building_name,
                  CAST(ROUND(SUM(r.energy_kwh) * 0.12, 2) AS DECIMAL(38,2)) AS energy_cost_eur
           FROM energy_readings r JOIN buildings b ON r.building_id = b.building_id GROUP BY 1, 2),
d AS (SELECT building_id, CAST(ROUND(MAX(demand_kw) * 15.00, 2) AS DECIMAL(38,2)) AS demand_charge_eur
      FROM peak_demand GROUP BY 1)
SELECT e.building_id, e.building_name, e.energy_cost_eur, d.demand_charge_eur,
       CAST(ROUND(e.energy_cost_eur + d.demand_charge_eur + 912.50, 2) AS DECIMAL(38,2)) AS total_bill_eur,
       CAST(ROUND(d.demand_charge_eur * 100 / NULLIF(e.energy_cost_eur + d.demand_charge_eur + 912.50, 0), 2)
            AS DECIMAL(38,2)) AS demand_percentage
FROM e JOIN d ON e.building_id = d.building_id
ORDER BY demand_percentage DESC NULLS FIRST, e.building_id
"""


def top_peak_events(peaks: DataFrame, buildings: DataFrame, tariff: Tariff = DEFAULT_TARIFF, k: int = 10) -> DataFrame:
    """The ``k`` costliest peak events by demand × rate (unrounded); a building may repeat."""
    events = peaks.join(buildings.select("building_id", "building_name"), "building_id").select(
        "peak_id", "building_name", "peak_date", "demand_kw",
        (F.col("demand_kw") * dec(tariff.demand_rate_per_kw)).cast("decimal(38,5)").alias("demand_charge_eur"),
    )
    order = [F.desc_nulls_last("demand_charge_eur"), F.asc("peak_id")]
    top = events.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *events.columns)


TOP_PEAK_EVENTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY demand_charge_eur DESC NULLS LAST, peak_id) AS INTEGER) AS rank, *
FROM (SELECT p.peak_id, b.building_name, p.peak_date, p.demand_kw,
             CAST(p.demand_kw * 15.00 AS DECIMAL(38,5)) AS demand_charge_eur
      FROM peak_demand p JOIN buildings b ON p.building_id = b.building_id)
ORDER BY demand_charge_eur DESC NULLS LAST, peak_id LIMIT 10
"""


def tariffs_on(dates: DataFrame, tariffs: DataFrame) -> DataFrame:
    """``dates`` (distinct ``building_id``, ``date``) with the building's tariff of that date, if it has one.

    Of several tariffs the one that began last applies, then the larger id; a
    missing bound is open.
    """
    prices = F.struct("price_per_kwh", "peak_price_per_kwh", "offpeak_price_per_kwh", "daily_fixed_fee", "demand_charge_per_kwh")
    valid = F.coalesce(F.col("effective_from") <= F.col("date"), F.lit(True)) & F.coalesce(F.col("date") <= F.col("effective_to"), F.lit(True))
    found = dates.join(tariffs, "building_id").where(valid & F.col("date").isNotNull())
    return found.groupBy("building_id", "date").agg(F.max_by(prices, F.struct("effective_from", "tariff_id")).alias("tariff")).select("building_id", "date", "tariff.*")


def tariff_bills(readings: DataFrame, tariffs: DataFrame, peaks: DataFrame) -> DataFrame:
    """Each building's monthly bill by its own tariffs: energy, daily fees and demand charge.

    Readings are summed per building, date and peak flag first, so prices meet
    a few rows a day. ``unpriced_readings`` counts readings whose energy has no
    price. Each part is rounded to cents before the parts are added.
    """
    used = readings.groupBy("building_id", F.to_date("timestamp").alias("date"), "is_peak_flag").agg(
        F.sum("energy_kwh").alias("kwh"), F.count("energy_kwh").alias("n")
    )
    own = F.when(F.col("is_peak_flag"), F.col("peak_price_per_kwh")).when(~F.col("is_peak_flag"), F.col("offpeak_price_per_kwh"))
    price = F.coalesce(own, F.col("price_per_kwh"))
    priced = used.join(tariffs_on(used.select("building_id", "date").distinct(), tariffs), ["building_id", "date"], "left")
    days = priced.groupBy("building_id", "date").agg(
        F.sum("kwh").alias("kwh"), F.sum(F.col("kwh") * price).alias("cost"), F.max("daily_fixed_fee").alias("fee"),
        F.sum(F.when(price.isNull(), F.col("n")).otherwise(0)).alias("unpriced"),
    )
    months = days.groupBy("building_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("kwh").alias("kwh"), F.sum("cost").alias("cost"), F.sum("fee").alias("fee"), F.sum("unpriced").alias("unpriced"),
        F.last_day(F.max("date")).alias("date"),
    )
    rates = tariffs_on(months.select("building_id", "date"), tariffs).select("building_id", "date", "demand_charge_per_kwh")

    def cents(amount):
        return F.coalesce(money(amount), dec("0.00").cast("decimal(38,2)"))

    parts = months.join(rates, ["building_id", "date"], "left").join(monthly_peaks(peaks), ["building_id", "year", "month"], "left").select(
        "building_id", "year", "month",
        F.coalesce(F.col("kwh"), F.lit(0)).cast("decimal(38,3)").alias("energy_kwh"),
        cents(F.col("cost")).alias("energy_cost_eur"),
        cents(F.col("fee")).alias("fixed_fee_eur"),
        cents(F.col("monthly_max_demand_kw") * F.col("demand_charge_per_kwh")).alias("demand_charge_eur"),
        F.col("unpriced").alias("unpriced_readings"),
    )
    total = F.col("energy_cost_eur") + F.col("fixed_fee_eur") + F.col("demand_charge_eur")
    return parts.withColumn("total_bill_eur", total.cast("decimal(38,2)")).select(
        *parts.columns[:-1], "total_bill_eur", "unpriced_readings"
    )


TARIFF_BILLS_SQL = """
WITH r AS (""" + CLEAN_READINGS_SQL + """),
p AS (SELECT r.reading_id, r.building_id, CAST(r.timestamp AS DATE) AS date, r.energy_kwh, t.daily_fixed_fee,
             COALESCE(CASE WHEN r.is_peak_flag THEN t.peak_price_per_kwh WHEN NOT r.is_peak_flag THEN t.offpeak_price_per_kwh END,
                      t.price_per_kwh) AS price
      FROM r LEFT JOIN energy_tariffs t ON t.building_id = r.building_id
           AND COALESCE(t.effective_from <= CAST(r.timestamp AS DATE), TRUE) AND COALESCE(t.effective_to >= CAST(r.timestamp AS DATE), TRUE)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY r.reading_id ORDER BY t.effective_from DESC NULLS LAST, t.tariff_id DESC NULLS LAST) = 1),
f AS (SELECT building_id, YEAR(date) AS year, MONTH(date) AS month, SUM(daily_fixed_fee) AS fee
      FROM (SELECT DISTINCT building_id, date, daily_fixed_fee FROM p) GROUP BY 1, 2, 3),
m AS (SELECT building_id, YEAR(date) AS year, MONTH(date) AS month, LAST_DAY(MAX(date)) AS last, SUM(energy_kwh) AS kwh,
             SUM(energy_kwh * price) AS cost, COUNT(*) FILTER (WHERE energy_kwh IS NOT NULL AND price IS NULL) AS unpriced
      FROM p GROUP BY 1, 2, 3),
d AS (SELECT m.building_id, m.year, m.month, t.demand_charge_per_kwh AS rate
      FROM m JOIN energy_tariffs t ON t.building_id = m.building_id
           AND COALESCE(t.effective_from <= m.last, TRUE) AND COALESCE(t.effective_to >= m.last, TRUE)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY m.building_id, m.last ORDER BY t.effective_from DESC NULLS LAST, t.tariff_id DESC) = 1),
b AS (SELECT m.building_id, CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month,
             CAST(COALESCE(m.kwh, 0) AS DECIMAL(38, 3)) AS energy_kwh,
             CAST(COALESCE(ROUND(m.cost, 2), 0) AS DECIMAL(38, 2)) AS energy_cost_eur,
             CAST(COALESCE(f.fee, 0) AS DECIMAL(38, 2)) AS fixed_fee_eur,
             CAST(COALESCE(ROUND(k.monthly_max_demand_kw * d.rate, 2), 0) AS DECIMAL(38, 2)) AS demand_charge_eur, m.unpriced
      FROM m JOIN f USING (building_id, year, month) LEFT JOIN d USING (building_id, year, month)
           LEFT JOIN (""" + MONTHLY_PEAKS_SQL + """) k USING (building_id, year, month))
SELECT building_id, year, month, energy_kwh, energy_cost_eur, fixed_fee_eur, demand_charge_eur,
       CAST(energy_cost_eur + fixed_fee_eur + demand_charge_eur AS DECIMAL(38, 2)) AS total_bill_eur, unpriced AS unpriced_readings
FROM b
"""
