"""An interrupted replacement leaves the stored forecasts as they were."""

import pytest
from pyspark.sql import functions as F

from gridlens.sources import forecast_store
from gridlens.sources.tables import Portfolio
from tests.conftest import sf_dir


def test_interrupted_replacement_changes_nothing(spark, tmp_path, monkeypatch):
    forecasts = Portfolio(spark, sf_dir("sf0.01")).energy_forecasts
    store = str(tmp_path / "store")
    forecast_store.create(forecasts, store)
    assert forecast_store.read(spark, store).exceptAll(forecasts).count() == 0
    new = forecasts.where("building_id % 2 = 0").withColumn("forecast_energy_kwh", F.lit(1))

    def fail(*args):
        raise OSError("storage went away")

    with monkeypatch.context() as broken:
        broken.setattr(forecast_store, "_commit", fail)
        with pytest.raises(OSError):
            forecast_store.replace(spark, store, new)
    assert sorted(forecast_store.read(spark, store).collect()) == sorted(forecasts.collect())
    forecast_store.replace(spark, store, new)
    after = forecast_store.read(spark, store)
    assert after.count() == forecasts.count() == after.select("forecast_id").distinct().count()
    assert after.where("building_id % 2 = 0 AND forecast_energy_kwh <> 1").count() == 0


def test_clean_up_keeps_what_readers_see_and_deletes_the_rest(spark, scratch, monkeypatch):
    forecasts = Portfolio(spark, sf_dir("odd")).energy_forecasts
    store = f"{scratch}/store"
    forecast_store.create(forecasts, store)
    for hours in range(1, 4):
        moved = F.col("forecast_timestamp") + F.make_dt_interval(hours=F.lit(hours))
        forecast_store.replace(spark, store, forecasts.where("building_id % 2 = 0").withColumn("forecast_timestamp", moved))
    rows = lambda: sorted(map(repr, forecast_store.read(spark, store).collect()))
    stored = lambda: spark.read.parquet(f"{store}/sets").count()
    before = rows()
    assert stored() > len(before)

    def fail(*args, **kwargs):
        raise OSError("storage went away")

    with monkeypatch.context() as broken:
        broken.setattr(forecast_store, "_commit", fail)
        with pytest.raises(OSError):
            forecast_store.clean_up(spark, store)
    assert rows() == before
    assert len(forecast_store.clean_up(spark, store, delete=False)) == 4 and rows() == before
    assert forecast_store.clean_up(spark, store) == [] == forecast_store.clean_up(spark, store)
    assert rows() == before
    live = forecast_store.read(spark, store).inputFiles()
    assert len({f.rsplit("/", 1)[0] for f in live}) == 1
    forecast_store.replace(spark, store, forecasts.where("building_id % 2 = 1").withColumn("forecast_energy_kwh", F.lit(2)))
    assert forecast_store.read(spark, store).where("building_id % 2 = 1 AND forecast_energy_kwh <> 2").isEmpty() and len(rows()) == len(before)


def test_sets_of_other_processes_are_left_to_their_owner(spark, scratch, monkeypatch):
    forecasts = Portfolio(spark, sf_dir("sf0.001")).energy_forecasts
    store = f"{scratch}/store"
    forecast_store.create(forecasts, store)
    forecast_store.replace(spark, store, forecasts)
    monkeypatch.setattr(forecast_store, "_MADE", set())
    left = forecast_store.clean_up(spark, store)
    assert len(left) == 2 and all(spark.read.parquet(folder).count() for folder in left)
