"""The stored monthly rollup: however readings are delivered, its totals and KPIs are those of all readings."""

import pytest
from pyspark.sql import functions as F

from gridlens.operators import consumption, kpis
from gridlens.plans import efficiency, jobs
from gridlens.sources import kpi_rollup
from gridlens.sources.tables import Portfolio
from tests.conftest import sf_dir


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.fixture(scope="module")
def portfolio(spark):
    return Portfolio(spark, sf_dir("sf0.001"))


def test_deliveries_add_up_and_repeats_change_nothing(spark, portfolio, scratch):
    loaded = F.when(F.col("reading_id") % 10 != 0, F.col("created_at"))
    readings, store = portfolio.energy_readings.withColumn("created_at", loaded), f"{scratch}/rollup"
    kpi_rollup.create(spark, store)
    assert kpi_rollup.read(spark, store).count() == 0
    recent = F.col("created_at") >= "2023-08-01"
    early = kpi_rollup.add(spark, store, readings.where(~recent | F.col("created_at").isNull()))
    before = _rows(kpi_rollup.read(spark, store))
    assert "" in early and kpi_rollup.add(spark, store, readings.where(~recent)) == []
    late = kpi_rollup.add(spark, store, readings)
    assert min(late) == "2023-08" and not set(early) & set(late)
    whole = f"{scratch}/other"
    kpi_rollup.create(spark, whole)
    kpi_rollup.add(spark, whole, readings, F.pmod("reading_id", F.lit(3)).cast("string"))
    assert _rows(kpi_rollup.read(spark, store)) == _rows(kpi_rollup.read(spark, whole)) != before


def test_an_interrupted_delivery_is_added_by_the_next_call(spark, portfolio, scratch, monkeypatch):
    store = f"{scratch}/rollup"
    kpi_rollup.create(spark, store)
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "createDataFrame", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            kpi_rollup.add(spark, store, portfolio.energy_readings)
    assert kpi_rollup.read(spark, store).count() == 0
    kpi_rollup.add(spark, store, portfolio.energy_readings)
    total = kpi_rollup.read(spark, store).agg(F.sum("readings")).first()[0]
    assert total == portfolio.energy_readings.where("building_id IS NOT NULL").count()


def test_kpis_from_the_rollup_equal_those_from_the_readings(spark, portfolio, scratch):
    jobs.run_kpi_rollup(spark, sf_dir("sf0.001"), output_dir=scratch)
    direct = {
        "load_factor": kpis.load_factor(portfolio.energy_readings, portfolio.buildings),
        "energy_use_intensity": kpis.energy_use_intensity(portfolio.energy_readings, portfolio.buildings),
        "building_peak_demand": kpis.building_peak_demand(portfolio.energy_readings, portfolio.buildings),
        "composite_ranking": efficiency.composite_ranking(spark, sf_dir("sf0.001")),
        "monthly_consumption": consumption.monthly_consumption(portfolio.energy_readings, portfolio.buildings),
    }
    for name, expected in direct.items():
        assert _rows(spark.read.parquet(f"{scratch}/{name}")) == _rows(expected), name


def test_the_ranking_reads_stored_totals_only(spark):
    plan = efficiency.composite_ranking(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "building-totals" in plan and "energy_readings" not in plan
