"""Batch ingest of old and new deliveries, and streaming ingest and aggregates across a restart."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridlens.sources import ingest
from gridlens.streaming import readings as streaming

LOAD_TIME = datetime.datetime(2025, 2, 1, 12, 0, 0)


def _old_delivery(spark, path):
    # Made up for the test: an older delivery with the short column names and no flag, source or load-time columns.
    rows = [
        (1, 10, "2024-01-01 00:00:00", "1.500", "6.000", "-99.99", "40.00"),
        (2, 10, "2024-01-01 00:15:00", "-3.000", None, "5.25", None),
        (None, 10, "2024-01-01 00:30:00", "1.000", "1.000", "1.00", "1.00"),
        (4, None, None, "1.000", "1.000", "1.00", "1.00"),
        (5, 99, "2024-02-10 08:00:07", "2.250", "9.000", None, "55.50"),
        (6, 99, "2024-02-10 08:00:07", "2.250", "9.000", None, "55.50"),
    ]
    df = spark.createDataFrame(rows, "reading_id long, building_id long, ts string, e string, d string, t string, h string").select(
        "reading_id", "building_id", F.to_timestamp_ntz("ts").alias("timestamp"),
        F.col("e").cast("decimal(10,3)").alias("energy_kwh"), F.col("d").cast("decimal(10,3)").alias("demand_kw"),
        F.col("t").cast("decimal(5,2)").alias("temperature"), F.col("h").cast("decimal(5,2)").alias("humidity"),
    )
    df.write.parquet(path)


def test_old_delivery_is_conformed_and_rerun_overwrites(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    _old_delivery(spark, source)
    report = ingest.ingest_readings(spark, source, target, load_time=LOAD_TIME)
    assert (report.rows_written, report.rows_rejected) == (4, 2)
    report = ingest.ingest_readings(spark, source, target, load_time=LOAD_TIME)
    table = ingest.read_readings_table(spark, target)
    rows = {r.reading_id: r for r in table.collect()}
    assert sorted(rows) == [1, 2, 5, 6]
    assert rows[1].temperature_celsius == Decimal("-99.99") and rows[1].humidity_percent == Decimal("40.00")
    assert rows[2].energy_kwh == Decimal("-3.000") and rows[2].demand_kw is None
    assert rows[5].is_peak_flag is None and rows[5].source is None and rows[5].created_at == LOAD_TIME
    assert table.schema["energy_kwh"].dataType.simpleString() == "decimal(10,3)"
    months = {p.name for p in (tmp_path / "out").iterdir() if p.name.startswith(ingest.MONTH_COLUMN)}
    assert months == {"reading_month=2024-01", "reading_month=2024-02"}


def _arrivals(spark, folder):
    # Made up for the test: three arriving files, the last one holding a reading weeks late.
    batches = [
        [(1, 1, "2024-03-01 10:00:00", "1.000", "4.000"), (2, 1, "2024-03-01 10:15:00", "2.000", "8.000")],
        [(3, 1, "2024-03-01 10:30:00", None, "2.000"), (4, 2, "2024-03-02 00:00:00", "5.000", None)],
        [(5, 1, "2024-03-01 10:45:00", "3.000", "9.500"), (6, None, "2024-03-01 10:45:00", "3.000", "9.500")],
    ]
    frames = []
    for rows in batches:
        frames.append(spark.createDataFrame(rows, "reading_id long, building_id long, ts string, e string, d string").select(
            "reading_id", "building_id", F.to_timestamp_ntz("ts").alias("timestamp"),
            F.col("e").cast("decimal(10,3)").alias("energy_kwh"), F.col("d").cast("decimal(10,3)").alias("demand_kw"),
        ))
    return frames


def test_stream_survives_a_restart(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    arrivals = _arrivals(spark, inbox)
    arrivals[0].write.parquet(inbox)
    result, table = str(tmp_path / "hourly"), str(tmp_path / "table")

    def run():
        stream = streaming.read_stream(spark, inbox, max_files_per_trigger=1)
        streaming.start_running_aggregate(
            streaming.hourly_consumption(streaming.conformed_stream(stream)), result, str(tmp_path / "ck1")
        ).awaitTermination()
        streaming.start_append(streaming.read_stream(spark, inbox), table, str(tmp_path / "ck2")).awaitTermination()

    run()
    for frame in arrivals[1:]:
        frame.write.mode("append").parquet(inbox)
    assert streaming.compact(spark, result, ["building_id", "hour"]) >= 0
    run()
    run()
    hourly = {(r.building_id, r.hour): r for r in streaming.latest(spark, result, ["building_id", "hour"]).collect()}
    ten = hourly[(1, datetime.datetime(2024, 3, 1, 10))]
    assert (ten.readings, ten.energy_kwh, ten.max_demand_kw) == (4, Decimal("6.000"), Decimal("9.500"))
    two = hourly[(2, datetime.datetime(2024, 3, 2, 0))]
    assert (two.readings, two.energy_kwh, two.max_demand_kw) == (1, Decimal("5.000"), None)
    assert len(hourly) == 2
    ids = [r.reading_id for r in ingest.read_readings_table(spark, table).collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6]


def test_result_before_any_batch_is_reported(spark, tmp_path):
    with pytest.raises(ValueError):
        streaming.latest(spark, str(tmp_path / "nothing"), ["building_id", "hour"])


def test_clustered_layout_sorts_each_file_by_building_and_time(spark, tmp_path):
    import pyarrow.parquet as pq

    rows = spark.range(0, 2000).select(
        (F.col("id") % 5).alias("building_id"),
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 3600).cast("timestamp_ntz").alias("timestamp"),
        F.col("id").alias("reading_id"),
    )
    target = tmp_path / "clustered"
    ingest.write_clustered(rows, str(target), file_rows=500)
    files = sorted(target.glob(f"{ingest.MONTH_COLUMN}=*/*.parquet"))
    assert len({f.parent.name for f in files}) == 4
    for f in files:
        t = pq.read_table(f).to_pandas()
        keys = list(zip(t["building_id"], t["timestamp"]))
        assert keys == sorted(keys)
    assert spark.read.parquet(str(target)).count() == 2000


@pytest.mark.parametrize("rows", [3000, 12000])
def test_files_keep_their_size_as_the_table_grows(spark, tmp_path, rows):
    import pyarrow.parquet as pq

    table = spark.range(rows).select(
        (F.col("id") % 7).alias("building_id"), F.lit("2024-05-01").cast("timestamp_ntz").alias("timestamp"), F.col("id").alias("reading_id")
    ).withColumn("timestamp", F.expr("timestamp + make_dt_interval(0, 0, reading_id % 40000)"))
    ingest.write_clustered(table, str(tmp_path / "out"), file_rows=1000)
    sizes = [pq.read_metadata(f).num_rows for f in (tmp_path / "out").glob("*/*.parquet")]
    assert len(sizes) == rows // 1000 and sum(sizes) == rows and max(sizes) < 1500


def test_append_opens_only_the_months_of_its_batch(spark, tmp_path):
    target = str(tmp_path / "table")
    for frame in _arrivals(spark, None):
        ingest.write_clustered(frame.unionByName(frame.withColumn("timestamp", F.expr("timestamp + INTERVAL 2 MONTHS"))), target)
    known = streaming.stored_ids(spark, target, ["2024-05"])
    assert sorted(r[0] for r in known.collect()) == [5, 6]
    scan = known._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(reading_month" in scan or "PartitionFilters: [(reading_month" in scan
