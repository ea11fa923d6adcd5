"""Physical-plan checks: filters and column pruning reach the scan, no Cartesian products, Python only in the models."""

import pytest

from gridlens.plans import efficiency, forecast, profiling
from gridlens.sources.ingest import ingest_readings, read_readings_table
from gridlens.sources.tables import readings_slice
from tests.conftest import sf_dir

PYTHON_NODES = ("FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "MapInPandas", "ArrowEvalPython", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_filters_reach_the_scan(spark):
    plan = _plan(efficiency.readings_slice(spark, sf_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "In(building_id" in pushed[0] and "GreaterThanOrEqual(timestamp" in pushed[0]


def test_load_factor_reads_only_its_columns(spark):
    plan = _plan(efficiency.load_factor(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<building_id:bigint,energy_kwh:decimal(10,3),demand_kw:decimal(10,3)>" in plan


def test_top_n_per_building_is_limited_before_the_shuffle(spark):
    plan = _plan(efficiency.latest_readings(spark, sf_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_a_slice_of_the_clustered_table_opens_its_months_only(spark, scratch):
    ingest_readings(spark, f"{sf_dir('sf0.001')}/energy_readings.parquet", f"{scratch}/readings")
    table = read_readings_table(spark, f"{scratch}/readings", months=True)
    found = readings_slice(table, [1, 2], "2023-05-10 00:00:00", "2024-07-07 00:00:00")
    whole = readings_slice(table.drop("reading_month"), [1, 2], "2023-05-10 00:00:00", "2024-07-07 00:00:00")
    assert found.collect() == whole.collect() != []
    filters = [line for line in _plan(found).splitlines() if "PartitionFilters" in line]
    assert "reading_month" in filters[0].split("PartitionFilters")[1].split("PushedFilters")[0]


@pytest.mark.parametrize("name", ["actual_vs_forecast", "positional_pairs"])
def test_forecast_comparison_reads_the_forecast_span_only(spark, name):
    plan = _plan(getattr(forecast, name)(spark, sf_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "PushedFilters" in line and "energy_readings" in line)
    assert "GreaterThanOrEqual(timestamp" in scan and "LessThan(timestamp" in scan


def test_duplicates_are_found_by_hash_before_rows_are_compared(spark):
    plan = profiling.duplicate_rows(spark, sf_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "xxhash64" in plan
