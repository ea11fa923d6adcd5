"""Small hand-computed cases: thresholds, NULLs, decimal money and the flag count law."""

import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.functions import exact_quotient, ratio_percent
from gridlens.operators import anomalies, billing, cleaning, forecasting, kpis, quality


def _readings(spark, rows):
    """rows: (building_id, "yyyy-MM-dd HH:mm:ss", energy, demand) with energies and demands as strings or None."""
    return spark.createDataFrame(
        [(i + 1, b, t, e, d) for i, (b, t, e, d) in enumerate(rows)],
        "reading_id long, building_id long, ts string, e string, d string",
    ).select(
        "reading_id", "building_id", F.to_timestamp_ntz("ts").alias("timestamp"),
        F.col("e").cast("decimal(10,3)").alias("energy_kwh"), F.col("d").cast("decimal(10,3)").alias("demand_kw"),
    )


def _buildings(spark, ids):
    return spark.createDataFrame([(i, f"B{i}") for i in ids], "building_id long, building_name string")


@pytest.mark.parametrize(
    "energy, demand, percent, rating",
    [
        (["1", "2", "3", "2"], ["4", "8", "12", "8"], Decimal("66.67"), "Efficient"),
        (["2.5", "1.5", "1", "1"], ["10", "6", "4", "4"], Decimal("60.00"), "Average"),
        (["2.5", "0.5", "0.5", "0.5"], ["10", "2", "2", "2"], Decimal("40.00"), "Inefficient"),
        (["1", None], ["4", None], Decimal("50.00"), "Average"),
        (["0", "0"], ["0", "0"], None, "Inefficient"),
    ],
)
def test_load_factor_thresholds_and_nulls(spark, energy, demand, percent, rating):
    rows = [(7, f"2024-01-01 00:{15 * i:02d}:00", e, d) for i, (e, d) in enumerate(zip(energy, demand))]
    row = kpis.load_factor(_readings(spark, rows), _buildings(spark, [7])).first()
    assert row.load_factor_percent == percent and row.efficiency_rating == rating


@pytest.fixture()
def billing_inputs(spark):
    peaks = spark.createDataFrame(
        [(1, 9, "2023-11-03", "10"), (2, 9, "2023-11-20", "12"), (3, 9, "2023-12-05", "8"), (4, 9, "2024-01-09", "25")],
        "peak_id long, building_id long, d string, kw string",
    ).select("peak_id", "building_id", F.to_date("d").alias("peak_date"), F.col("kw").cast("decimal(10,3)").alias("demand_kw"))
    readings = _readings(spark, [
        (9, "2023-06-01 00:00:00", "1000", "25"), (9, "2024-06-01 00:00:00", "500", "25"), (9, "2025-06-01 00:00:00", "100", "25"),
    ])
    return readings, peaks, _buildings(spark, [9])


def test_billing_by_hand(spark, billing_inputs):
    readings, peaks, buildings = billing_inputs
    monthly = [r.monthly_demand_charge_eur for r in billing.monthly_demand_charges(peaks).collect()]
    assert monthly == [Decimal("180.00"), Decimal("120.00"), Decimal("375.00")]
    assert {r.annual_demand_charge_eur for r in billing.monthly_demand_charges(peaks).collect()} == {Decimal("675.00")}
    bills = {r.year: r for r in billing.annual_bill(readings, peaks, buildings).collect()}
    assert sorted(bills) == [2023, 2024]
    assert bills[2023].total_annual_bill_eur == Decimal("1332.50") and bills[2024].total_annual_bill_eur == Decimal("1347.50")
    shares = {r.year: r.demand_percentage_of_bill for r in billing.demand_share(readings, peaks, buildings).collect()}
    assert shares == {2023: Decimal("22.51"), 2024: Decimal("27.83")}
    yoy = {r.year: r.yoy_change_percent for r in billing.demand_charge_yoy(peaks, buildings).collect()}
    assert yoy[2023] is None and float(yoy[2024]) == 25.0
    costs = {r.year: r.energy_cost_eur for r in billing.annual_energy_cost(readings, buildings).collect()}
    assert costs == {2023: Decimal("120.00"), 2024: Decimal("60.00"), 2025: Decimal("12.00")}
    all_time = billing.demand_share_all_time(readings, peaks, buildings).first()
    assert (all_time.energy_cost_eur, all_time.demand_charge_eur, all_time.total_bill_eur, all_time.demand_percentage) == (
        Decimal("192.00"), Decimal("375.00"), Decimal("1479.50"), Decimal("25.35"))


def test_describe_and_outliers_by_hand(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "energy_kwh double")
    d = quality.describe_numeric(df, ["energy_kwh"]).first()
    assert (d["count"], d.mean, round(d.std, 4), d.q25, d.q50, d.q75) == (5, 22.0, 43.6177, 2.0, 3.0, 4.0)
    o = quality.iqr_outliers(df, ["energy_kwh"]).first()
    assert (o.lower_bound, o.upper_bound, o.outlier_count) == (-1.0, 7.0, 1)


def test_waste_projection_by_hand(spark):
    incidents = spark.createDataFrame([(1, 3, "10.00"), (2, 3, "20.50")], "anomaly_id long, building_id long, c string").select(
        "anomaly_id", "building_id", F.col("c").cast("decimal(12,2)").alias("cost_impact_eur"))
    row = anomalies.waste_projection(incidents, _buildings(spark, [3])).first()
    assert (row.anomaly_count, row.total_cost_2years, row.annual_projection_eur, row.portfolio_projection_eur) == (
        2, Decimal("30.50"), Decimal("793.00"), Decimal("13216.67"))


def test_accuracy_and_grade_by_hand(spark):
    pairs = spark.createDataFrame([(1, 2.0, 1.0), (1, 4.0, 5.0), (1, 5.0, 3.0), (1, None, 9.0)],
                                  "building_id long, actual double, forecasted double")
    acc = forecasting.forecast_accuracy(pairs)
    row = forecasting.accuracy_grade(acc).first()
    a = acc.first()
    assert (round(a.mae, 3), round(a.mape, 2), round(a.rmse, 3), round(a.mbe, 3)) == (1.333, 38.33, 1.414, 0.667)
    assert row.grade == "Good"


def test_training_frame_and_future_grid_by_hand(spark):
    readings = _readings(spark, [(5, "2024-01-01 00:00:00", "1", "1"), (5, "2024-01-01 23:45:00", "1", "1"),
                                 (5, "2024-01-02 00:00:00", "1", "1")])
    weather = spark.createDataFrame([(1, 5, "2024-01-01", "3.5")], "weather_id long, building_id long, d string, t string").select(
        "weather_id", "building_id", F.to_date("d").alias("weather_date"), F.col("t").cast("decimal(5,2)").alias("temperature_avg"))
    training = forecasting.readings_with_weather(readings, weather)
    assert sorted(r.reading_id for r in training.collect()) == [1, 2]
    grid = forecasting.future_grid(training).orderBy("step").collect()
    assert len(grid) == 48
    assert grid[0].ds == datetime.datetime(2024, 1, 2, 0, 45) and grid[-1].ds == datetime.datetime(2024, 1, 3, 23, 45)


def test_hourly_means_against_forecast_by_hand(spark):
    readings = _readings(spark, [(4, f"2024-01-01 10:{m:02d}:00", str(v), "1") for m, v in ((0, 1), (15, 2), (30, 3), (45, 4))])
    forecasts = spark.createDataFrame([(1, 4, "2024-01-01 10:00:00", "-1"), (2, 4, "2024-01-01 11:00:00", "2")],
                                      "forecast_id long, building_id long, ts string, e string").select(
        "forecast_id", "building_id", F.to_timestamp_ntz("ts").alias("forecast_timestamp"),
        F.col("e").cast("decimal(12,3)").alias("forecast_energy_kwh"))
    rows = forecasting.actual_vs_forecast(readings, forecasts).collect()
    assert [(r.forecasted, r.actual) for r in rows] == [(0.0, 2.5), (2.0, None)]


def test_distinct_scores_flag_the_upper_tail(spark):
    n = 70_081
    scores = np.random.default_rng(5).permutation(n).astype(float)
    df = spark.createDataFrame([(i, 17, float(s)) for i, s in enumerate(scores)], "reading_id long, building_id long, score double")
    flags = anomalies.flag_anomalies(df)
    assert flags.where("anomaly = -1").count() == 701


def test_outliers_from_stored_quartiles_match(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 6.0), (3.0, None), (4.0, 7.0), (100.0, -50.0)], "energy_kwh double, demand_kw double")
    cols = ["energy_kwh", "demand_kw"]
    direct = quality.iqr_outliers(df, cols).collect()
    reused = quality.iqr_outliers(df, cols, quartiles=quality.describe_numeric(df, cols)).collect()
    assert direct == reused


def test_shares_and_means_are_rounded_once(spark):
    """A decimal quotient of limited scale would first become 17.295 and 0.005, and then round up."""
    df = spark.sql("SELECT 172949996.00BD AS part, 1000000000.00BD AS whole, 0BD AS nothing")
    row = df.select(ratio_percent(F.col("part"), F.col("whole")), exact_quotient(F.lit(499997), F.lit(100000000)),
                    exact_quotient(-F.col("whole"), F.lit(8), 0), ratio_percent(F.col("part"), F.col("nothing"))).first()
    assert tuple(row) == (Decimal("17.29"), Decimal("0.00"), Decimal("-125000000"), None)
    kpi = spark.sql("SELECT CAST(v AS DECIMAL(38,2)) AS v FROM VALUES (48.87), (48.88) AS t(v)")
    named = {c: kpi.withColumnRenamed("v", c) for c in ("eui_kwh_per_m2", "peak_demand_kw", "load_factor_percent", "demand_percentage")}
    assert {r.avg_value for r in kpis.kpi_summary(*named.values()).collect()} == {48.88}


def test_histogram_values_on_edges_open_their_bin(spark):
    df = spark.sql("SELECT CAST(0.1 + id * 0.2BD AS DECIMAL(10,3)) AS energy_kwh FROM range(51)")
    assert [r["count"] for r in quality.energy_histogram(df).collect()] == [1] * 49 + [2]


def test_measures_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(1.0, None)], "energy_kwh double, demand_kw double")
    outliers = quality.iqr_outliers(df, ["energy_kwh", "demand_kw"]).collect()
    assert [(r.measure, r.q1, r.outlier_count) for r in outliers] == [("energy_kwh", 1.0, 0), ("demand_kw", None, 0)]
    assert [(r.measure, r["count"]) for r in quality.describe_numeric(df.limit(0), ["energy_kwh", "demand_kw"]).collect()] == [("energy_kwh", 0), ("demand_kw", 0)]


def test_meter_gaps_by_hand(spark):
    readings = _readings(spark, [(1, f"2024-01-01 {t}", None, None) for t in ("10:00:00", "10:14:59", "11:00:00")])
    gap, = cleaning.meter_gaps(readings, _buildings(spark, [1])).collect()
    assert (gap.gap_start, gap.gap_end, gap.missing_intervals) == (datetime.datetime(2024, 1, 1, 10, 30), datetime.datetime(2024, 1, 1, 10, 45), 2)
