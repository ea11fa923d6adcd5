"""The stored-forecast table: forecast sets in Parquet, replaced building by building in one commit.

A new forecast set is written to a folder of its own. It counts only once its
line in ``commits`` exists, a single small file written last, so an interrupted
replacement leaves the table as it was, and readers see either all of a set or
none of it. A building's current rows are those of the newest set that holds
the building. Nothing stored is rewritten. ``clean_up`` gathers the current rows
in one new set that takes the place of all before it, so reads open live sets
only. One writer at a time.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schemas

COLUMNS = tuple(schemas.schema("energy_forecasts").fieldNames())
#: A set that is ``whole`` holds every current row of its time: sets with smaller numbers are dead.
COMMITS = "number bigint, forecast_set string, whole boolean"
#: New rows numbered in one task; each task has its own range of ids.
ROWS_PER_RANGE = 1_000_000
#: Folders of sets that this process wrote: the only ones it may delete.
_MADE: set[str] = set()


def _write_set(rows: DataFrame, path: str) -> str:
    """Write a set that nobody reads yet; returns its name."""
    name = f"set-{uuid.uuid4().hex}"
    _MADE.add(_set_path(path, name))
    rows.select(*COLUMNS).write.parquet(_set_path(path, name))
    return name


def _set_path(path: str, name: str) -> str:
    return f"{path}/sets/forecast_set={name}"


def _commit(spark: SparkSession, path: str, number: int, name: str, whole: bool = False) -> None:
    spark.createDataFrame([(number, name, whole)], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def create(forecasts: DataFrame, path: str) -> None:
    """Start a store with these forecasts at ``path``, where nothing may exist yet."""
    forecasts.sparkSession.createDataFrame([], COMMITS).write.parquet(f"{path}/commits")
    _commit(forecasts.sparkSession, path, 0, _write_set(_conformed(forecasts), path), whole=True)


def _conformed(rows: DataFrame, load_time: datetime.datetime | None = None) -> DataFrame:
    """The declared columns; absent ones are NULL, and a missing ``created_at`` becomes the load time."""
    fields = schemas.schema("energy_forecasts").fields
    found = {f.name: F.col(f.name) if f.name in rows.columns else F.lit(None) for f in fields}
    if load_time is not None:
        found["created_at"] = F.coalesce(found["created_at"], F.lit(load_time))
    return rows.select(*[found[f.name].cast(f.dataType).alias(f.name) for f in fields])


def _sets(spark: SparkSession, path: str) -> tuple[list[tuple[int, str]], list[str]]:
    """Live sets with their numbers, oldest first, and the names of dead ones. There is one set for each replacement."""
    commits = spark.read.schema(COMMITS).parquet(f"{path}/commits").orderBy("number").collect()
    base = max((row.number for row in commits if row.whole), default=0)
    return [(row.number, row.forecast_set) for row in commits if row.number >= base], [row.forecast_set for row in commits if row.number < base]


def read(spark: SparkSession, path: str) -> DataFrame:
    """The current forecasts."""
    live, _ = _sets(spark, path)
    schema = schemas.schema("energy_forecasts").add("forecast_set", "string")
    rows = spark.read.schema(schema).option("basePath", f"{path}/sets").parquet(*[_set_path(path, name) for _, name in live])
    if len(live) == 1:
        return rows.select(*COLUMNS)
    rows = rows.join(F.broadcast(spark.createDataFrame(live, "number bigint, forecast_set string")), "forecast_set")
    newest = rows.groupBy(F.col("building_id").alias("_building")).agg(F.max("number").alias("_newest"))
    current = F.col("building_id").eqNullSafe(F.col("_building")) & (F.col("number") == F.col("_newest"))
    return rows.join(newest, current, "left_semi").select(*COLUMNS)


def clean_up(spark: SparkSession, path: str, delete: bool = True) -> list[str]:
    """Gather the current forecasts in one set and delete the sets it supersedes; what ``read`` returns stays the same.

    The new set counts from its commit on, so an interrupted clean-up loses
    nothing and the next one finishes it. Readers that began earlier still use
    the old sets: with ``delete`` off these stay until a later call. Only sets
    that this process wrote are deleted; the folders of others are returned, to
    be removed by whoever owns the storage.
    """
    live, _ = _sets(spark, path)
    if len(live) > 1:
        _commit(spark, path, live[-1][0] + 1, _write_set(read(spark, path), path), whole=True)
    dead = [_set_path(path, name) for name in _sets(spark, path)[1]]
    left = []
    for folder in dead:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if delete and folder in _MADE:
            files.delete(place, True)
            _MADE.discard(folder)
        elif files.exists(place):
            left.append(folder)
    return left


def replace(spark: SparkSession, path: str, new_rows: DataFrame, load_time: datetime.datetime | None = None) -> DataFrame:
    """Replace all stored rows of every building in ``new_rows`` by those rows; returns the rows written.

    New ids start above all ids of the buildings that stay, and depend on the
    new rows alone, so a rerun with the same set gives the same table. Rows
    without a building are left out.
    """
    load_time = load_time or datetime.datetime.now().replace(microsecond=0)
    incoming = _conformed(new_rows.where(F.col("building_id").isNotNull()), load_time)
    kept = read(spark, path).join(incoming.select("building_id").distinct(), "building_id", "left_anti")
    base = int(kept.agg(F.coalesce(F.max("forecast_id"), F.lit(0))).first()[0])
    values = [c for c in COLUMNS if c != "forecast_id"]
    ranges = incoming.count() // ROWS_PER_RANGE + 1
    ordered = incoming.repartition(ranges, "building_id").sortWithinPartitions(*values)
    name = _write_set(ordered.withColumn("forecast_id", F.lit(base + 1) + F.monotonically_increasing_id()), path)
    _commit(spark, path, _sets(spark, path)[0][-1][0] + 1, name)
    return spark.read.schema(schemas.schema("energy_forecasts")).parquet(_set_path(path, name))
