"""Queries paired with the SQL that states their result, for the DuckDB comparison tests."""

from gridlens.operators import anomalies, billing, cleaning, consumption, forecasting, kpis, quality
from gridlens.plans import billing as billing_plans
from gridlens.plans import efficiency, forecast, jobs, profiling
from gridlens.plans import reports
from gridlens.sources import ingest, kpi_rollup, tables

CASES = {
    "top_consumers": (efficiency.top_consumers, consumption.TOP_CONSUMERS_SQL),
    "building_stats": (efficiency.building_stats, consumption.BUILDING_STATS_SQL),
    "temperature_correlation": (efficiency.temperature_correlation, consumption.TEMPERATURE_CORRELATION_SQL),
    "hourly_profile": (efficiency.hourly_profile, consumption.HOURLY_PROFILE_SQL),
    "peak_hour": (efficiency.peak_hour, consumption.PEAK_HOUR_SQL),
    "weekday_profile": (efficiency.weekday_profile, consumption.WEEKDAY_PROFILE_SQL),
    "energy_by_building_type": (efficiency.energy_by_building_type, consumption.ENERGY_BY_BUILDING_TYPE_SQL),
    "occupancy_energy": (efficiency.occupancy_energy, consumption.OCCUPANCY_ENERGY_SQL),
    "monthly_consumption": (efficiency.monthly_consumption, consumption.MONTHLY_CONSUMPTION_SQL),
    "top_building_trends": (efficiency.top_building_trends, consumption.TOP_BUILDING_TRENDS_SQL),
    "latest_readings": (efficiency.latest_readings, consumption.LATEST_READINGS_SQL),
    "load_factor": (efficiency.load_factor, kpis.LOAD_FACTOR_SQL),
    "building_peak_demand": (efficiency.building_peak_demand, kpis.BUILDING_PEAK_DEMAND_SQL),
    "energy_use_intensity": (efficiency.energy_use_intensity, kpis.ENERGY_USE_INTENSITY_SQL),
    "composite_ranking": (efficiency.composite_ranking, kpis.COMPOSITE_RANKING_SQL),
    "kpi_summary": (efficiency.kpi_summary, kpis.KPI_SUMMARY_SQL),
    "monthly_peaks": (billing_plans.monthly_peaks, billing.MONTHLY_PEAKS_SQL),
    "monthly_demand_charges": (billing_plans.monthly_demand_charges, billing.MONTHLY_DEMAND_CHARGES_SQL),
    "annual_demand_charges": (billing_plans.annual_demand_charges, billing.ANNUAL_DEMAND_CHARGES_SQL),
    "demand_charge_yoy": (billing_plans.demand_charge_yoy, billing.DEMAND_CHARGE_YOY_SQL),
    "annual_energy_cost": (billing_plans.annual_energy_cost, billing.ANNUAL_ENERGY_COST_SQL),
    "annual_bill": (billing_plans.annual_bill, billing.ANNUAL_BILL_SQL),
    "demand_share": (billing_plans.demand_share, billing.DEMAND_SHARE_SQL),
    "demand_share_all_time": (billing_plans.demand_share_all_time, billing.DEMAND_SHARE_ALL_TIME_SQL),
    "top_peak_events": (billing_plans.top_peak_events, billing.TOP_PEAK_EVENTS_SQL),
    "waste_events": (billing_plans.waste_events, anomalies.WASTE_EVENTS_SQL),
    "waste_projection": (billing_plans.waste_projection, anomalies.WASTE_PROJECTION_SQL),
    "anomaly_overlay": (billing_plans.anomaly_overlay, anomalies.ANOMALY_OVERLAY_SQL),
    "table_row_counts": (profiling.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    "orphaned_readings": (profiling.orphaned_readings, quality.ORPHANED_READINGS_SQL),
    "reading_coverage": (profiling.reading_coverage, quality.READING_COVERAGE_SQL),
    "missing_values": (profiling.missing_values, quality.MISSING_VALUES_SQL),
    "duplicate_rows": (profiling.duplicate_rows, quality.DUPLICATE_ROWS_SQL),
    "describe_numeric": (profiling.describe_numeric, quality.DESCRIBE_NUMERIC_SQL),
    "iqr_outliers": (profiling.iqr_outliers, quality.IQR_OUTLIERS_SQL),
    "quality_flag_counts": (profiling.quality_flag_counts, quality.QUALITY_FLAG_COUNTS_SQL),
    "energy_histogram": (profiling.energy_histogram, quality.ENERGY_HISTOGRAM_SQL),
    "exploration_summary": (profiling.exploration_summary, profiling.EXPLORATION_SUMMARY_SQL),
    "constraint_violations": (profiling.constraint_violations, quality.CONSTRAINT_VIOLATIONS_SQL),
    "integrity_report": (profiling.integrity_report, profiling.INTEGRITY_REPORT_SQL),
    "readings_with_weather": (forecast.readings_with_weather, forecasting.READINGS_WITH_WEATHER_SQL),
    "future_grid": (forecast.future_grid, forecasting.FUTURE_GRID_SQL),
    "last_day_temperature": (forecast.last_day_temperature, forecasting.LAST_DAY_TEMPERATURE_SQL),
    "future_regressors": (forecast.future_regressors, forecasting.FUTURE_REGRESSORS_SQL),
    "forecast_window": (forecast.forecast_window, forecasting.FORECAST_WINDOW_SQL),
    "forecast_summary": (forecast.forecast_summary, forecasting.FORECAST_SUMMARY_SQL),
    "stored_forecast": (forecast.stored_forecast, forecasting.STORED_FORECAST_SQL),
    "actual_vs_forecast": (forecast.actual_vs_forecast, forecasting.ACTUAL_VS_FORECAST_SQL),
    "forecast_accuracy": (forecast.forecast_accuracy, forecasting.FORECAST_ACCURACY_SQL),
    "accuracy_grade": (forecast.accuracy_grade, forecasting.ACCURACY_GRADE_SQL),
    "positional_pairs": (forecast.positional_pairs, forecasting.POSITIONAL_PAIRS_SQL),
    "history_with_forecast": (forecast.history_with_forecast, forecasting.HISTORY_WITH_FORECAST_SQL),
    "readings_slice": (efficiency.readings_slice, tables.READINGS_SLICE_SQL),
    "sample_readings": (efficiency.sample_readings, tables.SAMPLE_READINGS_SQL),
    "building_directory": (efficiency.building_directory, tables.BUILDING_DIRECTORY_SQL),
    "reference_tables_ingest": (reports.reference_tables_ingest, ingest.REFERENCE_TABLES_INGEST_SQL),
    "readings_cleaning_job": (jobs.run_readings_cleaning, cleaning.CLEAN_READINGS_SQL),
    "tariff_billing_job": (jobs.run_tariff_billing, billing.TARIFF_BILLS_SQL),
    "meter_gaps": (profiling.meter_gaps, cleaning.METER_GAPS_SQL),
    "forecast_evaluation_job": (forecast.forecast_evaluation_job, forecasting.FORECAST_EVALUATION_SQL),
    "kpi_rollup_job": (jobs.run_kpi_rollup, kpi_rollup.KPI_ROLLUP_SQL),
}
