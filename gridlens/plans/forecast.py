"""Forecast-preparation and evaluation queries over a portfolio folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import consumption, forecasting, load_model
from gridlens.sources.tables import Portfolio


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return forecasting.readings_with_weather(p.energy_readings, p.weather_data)


def future_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.future_grid(readings_with_weather(spark, data_dir))


def last_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.last_day_temperature(readings_with_weather(spark, data_dir))


def future_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    training = forecasting.readings_with_weather(p.energy_readings, p.weather_data)
    return forecasting.future_regressors(
        forecasting.future_grid(training), p.weather_data, forecasting.last_day_temperature(training)
    )


def forecast_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_window(Portfolio(spark, data_dir).energy_forecasts)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_summary(Portfolio(spark, data_dir).energy_forecasts)


def stored_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.stored_forecast(Portfolio(spark, data_dir).energy_forecasts)


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return forecasting.history_with_forecast(
        consumption.latest_readings(p.energy_readings), forecasting.stored_forecast(p.energy_forecasts)
    )


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return forecasting.actual_vs_forecast(p.energy_readings, p.energy_forecasts)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.forecast_accuracy(actual_vs_forecast(spark, data_dir))


def accuracy_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasting.accuracy_grade(forecast_accuracy(spark, data_dir))


def positional_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return forecasting.positional_pairs(p.energy_readings, p.energy_forecasts)


def _training_and_regressors(p: Portfolio) -> tuple[DataFrame, DataFrame]:
    training = forecasting.readings_with_weather(p.energy_readings, p.weather_data)
    regressors = forecasting.future_regressors(
        forecasting.future_grid(training), p.weather_data, forecasting.last_day_temperature(training)
    )
    return training, regressors


def fit_load_models(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Portfolio(spark, data_dir)
    return load_model.fit_load_models(forecasting.readings_with_weather(p.energy_readings, p.weather_data))


def forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    training, regressors = _training_and_regressors(Portfolio(spark, data_dir))
    return load_model.forecast(load_model.fit_load_models(training), regressors).orderBy("building_id", "step")


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    training, regressors = _training_and_regressors(Portfolio(spark, data_dir))
    return load_model.forecast_components(training, regressors, load_model.fit_load_models(training))


def forecast_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storable rows of the seasonal-naive forecast (mean energy at the same time of day)."""
    p = Portfolio(spark, data_dir)
    training = forecasting.readings_with_weather(p.energy_readings, p.weather_data)
    naive = forecasting.same_time_of_day_mean(training, forecasting.future_grid(training))
    return forecasting.forecast_records(naive, model_name="same-time-of-day-mean")


def load_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridlens.plans.jobs import run_load_forecast

    return run_load_forecast(spark, data_dir)


def forecast_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridlens.plans.jobs import run_forecast_evaluation

    return run_forecast_evaluation(spark, data_dir)


def load_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the additive load model: each building's last two days predicted from the rest."""
    p = Portfolio(spark, data_dir)
    return load_model.backtest(forecasting.readings_with_weather(p.energy_readings, p.weather_data))
