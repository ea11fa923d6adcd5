"""End-to-end jobs: each reads the portfolio, runs its operators, writes its
tables to a fresh folder under the session's checkpoint root and returns its
summary read back from what was written.

Writing each stage's result to shared storage and reading it back cuts the
lineage: a lost executor only recomputes the unfinished stage, never the
model fits upstream of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import ratio_percent
from gridlens.operators import anomalies, billing, cleaning, consumption, forecasting, isolation_forest, kpis, load_model
from gridlens.plans.efficiency import kpi_inputs_of
from gridlens.session import workspace
from gridlens.sources import forecast_store, kpi_rollup
from gridlens.sources.tables import Portfolio


def _store(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    contamination: float = 0.01,
    trees: int = 100,
    max_samples: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Isolation-forest anomaly detection over every building.

    The forests are stored in ``models`` and the scores in ``scores``, so the forest is grown and applied
    once even though the thresholds and the flags both read them. Writes
    ``flags`` (score and anomaly per reading), ``by_hour``,
    ``by_weekday`` and ``earliest`` (first flagged readings per building);
    returns per building the scored readings, the flagged count and share.
    """
    out = output_dir or workspace(spark, "anomaly-detection")
    readings = Portfolio(spark, data_dir).energy_readings
    z = anomalies.standardize_features(anomalies.calendar_features(readings), keep=("timestamp", "energy_kwh"))
    scores = isolation_forest.isolation_scores(z, trees=trees, max_samples=max_samples, seed=seed, model_dir=f"{out}/models")
    scored = _store(scores, f"{out}/scores")
    flags = _store(
        anomalies.flag_anomalies(scored, contamination).select(
            "reading_id", "building_id", "timestamp", "energy_kwh", "score", "anomaly"
        ),
        f"{out}/flags",
    )
    anomalies.anomalies_by_hour(flags).write.mode("overwrite").parquet(f"{out}/by_hour")
    anomalies.anomalies_by_weekday(flags).write.mode("overwrite").parquet(f"{out}/by_weekday")
    anomalies.anomaly_sample(flags).write.mode("overwrite").parquet(f"{out}/earliest")
    summary = (
        flags.where(F.col("anomaly").isNotNull())
        .groupBy("building_id")
        .agg(F.count(F.lit(1)).alias("total_readings"), F.count_if(F.col("anomaly") == -1).alias("anomaly_count"))
        .select(
            "building_id", "total_readings", "anomaly_count",
            ratio_percent(F.col("anomaly_count").cast("decimal(20,0)"), F.col("total_readings")).cast("double").alias("anomaly_percent"),
        )
    )
    return _store(summary, f"{out}/summary").orderBy("building_id")


def run_load_forecast(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    output_dir: str | None = None,
    model_name: str = "gridlens-additive-v1",
) -> DataFrame:
    """Fit every building's load model, forecast 48 hours and store the forecasts.

    ``store_path`` is the forecast store to update; without one, a store is
    created from the folder's ``energy_forecasts`` table. A future hour without
    a recorded or last-day temperature takes the building's mean training
    temperature, and is listed in ``missing_temperatures``. Buildings too short
    to model keep their old forecasts. Returns the rows this run stored.
    """
    out = output_dir or workspace(spark, "load-forecast")
    p = Portfolio(spark, data_dir)
    if store_path is None:
        store_path = f"{out}/store"
        forecast_store.create(p.energy_forecasts, store_path)
    training = forecasting.readings_with_weather(p.energy_readings, p.weather_data)
    models = _store(load_model.fit_load_models(training), f"{out}/models")
    grid = forecasting.future_grid(training)
    regressors = _store(
        forecasting.future_regressors(grid, p.weather_data, forecasting.last_day_temperature(training)),
        f"{out}/future_regressors",
    )
    missing = forecasting.missing_future_temperatures(regressors).join(models.select("building_id"), "building_id", "left_semi")
    missing = _store(missing, f"{out}/missing_temperatures")
    complete = regressors.join(models.select("building_id", "temp_mean"), "building_id").withColumn(
        "temperature", F.coalesce("temperature", "temp_mean")
    )
    predicted = _store(load_model.forecast(models, complete), f"{out}/forecast")
    records = forecasting.forecast_records(predicted, model_name=model_name)
    written = forecast_store.replace(spark, store_path, records)
    return written.drop("created_at").orderBy("building_id", "forecast_timestamp")


def run_kpi_rollup(spark: SparkSession, data_dir: str, store_path: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Bring the monthly rollup up to date and compute every efficiency KPI from it.

    Readings are delivered by calendar month of their load time; months that
    ``store_path`` (a new rollup, if none is given) holds already aren't read
    again. Writes ``load_factor``, ``energy_use_intensity``,
    ``building_peak_demand``, ``composite_ranking`` and ``monthly_consumption``;
    returns the rollup, one row per building and month.
    """
    out = output_dir or workspace(spark, "kpi-rollup")
    p = Portfolio(spark, data_dir)
    if store_path is None:
        store_path = f"{out}/rollup"
        kpi_rollup.create(spark, store_path)
    kpi_rollup.add(spark, store_path, p.energy_readings)
    months = kpi_rollup.read(spark, store_path)
    totals = _store(kpis.merged_totals(months, "building_id"), f"{out}/building_totals")
    load, intensity, peak, share = kpi_inputs_of(totals, p.buildings, p.peak_demand)
    ranking = kpis.composite_ranking(load, intensity, peak, share)
    monthly = consumption.monthly_consumption_of(months, p.buildings)
    for name, report in {
        "load_factor": load, "energy_use_intensity": intensity, "building_peak_demand": peak, "composite_ranking": ranking, "monthly_consumption": monthly,
    }.items():
        report.write.mode("overwrite").parquet(f"{out}/{name}")
    return months


def run_readings_cleaning(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the readings table; writes ``clean``, ``quarantined`` and the ``report`` of rows by status.

    Returns the clean readings. Statuses are stored once and split from there.
    """
    out = output_dir or workspace(spark, "readings-cleaning")
    p = Portfolio(spark, data_dir)
    marked = _store(cleaning.mark_readings(p.energy_readings, p.buildings), f"{out}/marked", "status")
    marked.where("status = 'quarantined'").drop("status").write.mode("overwrite").parquet(f"{out}/quarantined")
    marked.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out}/report")
    return _store(cleaning.repair_values(marked.where("status = 'kept'").drop("status")), f"{out}/clean")


def run_tariff_billing(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the readings, bill every building and month by its own tariffs, and write the ``bills``."""
    out = output_dir or workspace(spark, "tariff-billing")
    p = Portfolio(spark, data_dir)
    clean = run_readings_cleaning(spark, data_dir, f"{out}/readings")
    return _store(billing.tariff_bills(clean, p.energy_tariffs, p.peak_demand), f"{out}/bills")


def run_score_stability(
    spark: SparkSession, data_dir: str, seeds: tuple[int, int] = (42, 43), output_dir: str | None = None
) -> DataFrame:
    """Flag every reading with forests of two seeds and compare the flags per building."""
    out = output_dir or workspace(spark, "score-stability")
    readings = Portfolio(spark, data_dir).energy_readings
    z = anomalies.standardize_features(anomalies.calendar_features(readings))  # not stored: it is larger than the readings
    flags = []
    for place, seed in enumerate(seeds):
        scores = isolation_forest.isolation_scores(z, seed=seed, model_dir=f"{out}/models-{place}")
        flags.append(_store(anomalies.flag_anomalies(_store(scores, f"{out}/scores-{place}")).drop("score"), f"{out}/flags-{place}"))
    return anomalies.flag_stability(*flags)


def run_weather_normalisation(
    spark: SparkSession, data_dir: str, reference_temperature: float | None = None, output_dir: str | None = None
) -> DataFrame:
    """Monthly energy adjusted to a reference temperature by each building's fitted load model."""
    out = output_dir or workspace(spark, "weather-normalisation")
    p = Portfolio(spark, data_dir)
    models = _store(load_model.fit_load_models(forecasting.readings_with_weather(p.energy_readings, p.weather_data)), f"{out}/models")
    return consumption.weather_normalised(
        p.energy_readings, p.weather_data, p.buildings, load_model.temperature_effects(models), reference_temperature
    )


def run_forecast_evaluation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compare stored forecasts with hourly actuals; writes the window and hourly table, returns accuracy and grade."""
    out = output_dir or workspace(spark, "forecast-evaluation")
    p = Portfolio(spark, data_dir)
    forecasting.forecast_window(p.energy_forecasts).write.mode("overwrite").parquet(f"{out}/window")
    hourly = _store(forecasting.actual_vs_forecast(p.energy_readings, p.energy_forecasts), f"{out}/hourly")
    accuracy = forecasting.forecast_accuracy(hourly)
    graded = accuracy.join(forecasting.accuracy_grade(accuracy).select("building_id", "grade"), "building_id")
    return _store(graded, f"{out}/accuracy").orderBy("building_id")
