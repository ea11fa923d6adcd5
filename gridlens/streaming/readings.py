"""Streaming ingest and running aggregates of meter readings.

Sources are folders of reading files, read with the declared schema by
Spark's file source. Progress (which files are done) and aggregation state
live in the query's checkpoint folder, so a stopped query restarts where it
left off.

Appending (``start_append``) adds only readings whose id the table does not
hold yet in the same month: after any stop and restart, every input reading is
in the table once, and a batch reads the ids of its own months only.

The aggregates keep every late row: there is no watermark, because a
reading may arrive weeks after its time and must still count. Their state
is the result itself (one row per building and hour or month). Each batch
emits only the keys it changed (update mode); ``foreachBatch`` writes them
to ``updates/batch=<id>``, overwriting that folder if the batch is retried,
and the current result is the latest version of each key.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions import dec, hour_floor, money
from gridlens.sources.ingest import MONTH_COLUMN, acceptance, conform_delivery, read_readings_table, read_schema

DEMAND_RATE_PER_KW = "15.00"


def read_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reading files arriving in ``source_dir``, with the declared schema (alias columns included)."""
    reader = spark.readStream.schema(read_schema("energy_readings"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def conformed_stream(stream: DataFrame, load_time: datetime.datetime | None = None) -> DataFrame:
    """Conformed as in batch ingest, rows without ``reading_id`` or ``timestamp`` left out."""
    load_time = load_time or datetime.datetime.now().replace(microsecond=0)
    return conform_delivery(stream, "energy_readings", load_time).where(acceptance("energy_readings"))


def stored_ids(spark: SparkSession, target: str, months: list[str]) -> DataFrame:
    """Ids of the table's readings in the given months (``yyyy-MM``)."""
    table = read_readings_table(spark, target, months=True)
    return table.where(F.col(MONTH_COLUMN).isin(months)).select("reading_id")


def start_append(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append conformed readings to the table at ``target`` (partitioned by month), exactly once per ``reading_id``.

    The table may already hold readings from a batch ingest, and any reader
    sees both. A batch that is repeated after a failure adds only the readings
    that didn't reach the table the first time. Ids are compared within the
    month of the reading's time, so other months' files are never opened.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn(MONTH_COLUMN, F.date_format("timestamp", "yyyy-MM"))
        rows = dated.dropDuplicates(["reading_id"])
        try:  # months are told before repeats are dropped, which needs a shuffle
            known = stored_ids(batch.sparkSession, target, [r[0] for r in dated.select(MONTH_COLUMN).distinct().collect()])
        except AnalysisException:  # the table doesn't exist yet
            known = None
        if known is not None:
            rows = rows.join(known, "reading_id", "left_anti").select(rows.columns)
        rows.write.mode("append").partitionBy(MONTH_COLUMN).parquet(target)

    writer = conformed_stream(stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_consumption(readings: DataFrame) -> DataFrame:
    """Per building and hour: rows, energy sum (NULL when none) and peak demand. Works on batch or stream input."""
    return (
        readings.where(F.col("building_id").isNotNull())
        .groupBy("building_id", hour_floor(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("energy_kwh").cast("decimal(38,3)").alias("energy_kwh"),
            F.max("demand_kw").alias("max_demand_kw"),
        )
    )


def monthly_max_demand(readings: DataFrame) -> DataFrame:
    """Per building and calendar month (``yyyy-MM``): the highest demand. Works on batch or stream input."""
    return (
        readings.where(F.col("building_id").isNotNull())
        .groupBy("building_id", F.date_format("timestamp", "yyyy-MM").alias("month"))
        .agg(F.max("demand_kw").alias("max_demand_kw"))
    )


def with_demand_charge(monthly: DataFrame, rate: str = DEMAND_RATE_PER_KW) -> DataFrame:
    return monthly.withColumn("demand_charge_eur", money(F.col("max_demand_kw") * dec(rate)))


def start_running_aggregate(aggregate: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate, writing each batch's changed keys to ``target/updates/batch=<id>``."""

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{target}/updates/batch={batch_id}")

    writer = aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _newest_snapshot(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    """The latest compacted snapshot under ``target/snapshots`` and the last batch it covers (-1 without one).

    Snapshot files become visible only when their write commits, so a
    snapshot interrupted by a failure is never read.
    """
    try:
        snapshots = spark.read.parquet(f"{target}/snapshots")
    except AnalysisException:
        return None, -1
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snapshots.where(F.col("upto") == F.lit(upto)).drop("upto"), int(upto)


def latest(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The current result: for each key, its values from the latest batch that changed it.

    Reads the newest compacted snapshot (if any) and only the update
    folders of later batches; ``batch=<id>`` folders are partitions, so the
    older ones are pruned without being listed row by row.
    """
    snapshot, upto = _newest_snapshot(spark, target)
    try:
        updates = spark.read.parquet(f"{target}/updates").where(F.col("batch") > F.lit(upto)).drop("batch")
    except AnalysisException:
        if snapshot is None:
            raise ValueError(f"{target} holds no results yet: the aggregate has not completed a batch") from None
        updates = snapshot.limit(0)
    if snapshot is not None:
        updates = snapshot.unionByName(updates)
    values = [c for c in updates.columns if c not in keys and c != "_batch"]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, target: str, keys: list[str]) -> int:
    """Write the current result as a snapshot covering every batch so far; returns that batch id.

    Later reads start from the snapshot, so their cost stays proportional to
    the result plus the batches since, however long the stream has run.
    """
    current = latest(spark, target, keys)
    upto = spark.read.parquet(f"{target}/updates").agg(F.max("batch")).first()[0]
    if upto is None:
        return -1
    current.withColumn("_batch", F.lit(int(upto))).write.mode("overwrite").parquet(f"{target}/snapshots/upto={upto}")
    return int(upto)
