"""Reading the portfolio tables and conforming deliveries to the declared schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens import schemas
from gridlens.session import configure


#: The column that the clustered readings table is partitioned by: the month of each reading as yyyy-MM.
MONTH_COLUMN = "reading_month"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table as a lazy DataFrame (Parquet: filters and columns are pushed to the scan)."""
    return spark.read.parquet(table_path(data_dir, name))


class Portfolio:
    """Lazy access to the tables of one portfolio folder: ``Portfolio(spark, path).energy_readings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLE_DDL:
            return self.table(name)
        raise AttributeError(name)

    def tables(self, names: Iterable[str] = schemas.TABLES) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table or query from a relational database, read in parallel ranges of a numeric key.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries at once instead of one full scan through one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def readings_slice(
    readings: DataFrame,
    building_ids: Iterable[int],
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Readings of the given buildings between optional inclusive bounds, in time order.

    The predicates are plain comparisons on stored columns, so they reach the
    Parquet scan as pushed filters. If ``readings`` has the month column that a
    clustered table is partitioned by, only the months of the range are opened.
    """
    ids = [int(i) for i in building_ids]
    cond = F.col("building_id").isin(ids)
    if start is not None:
        cond = cond & (F.col("timestamp") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col("timestamp") <= F.lit(end).cast("timestamp_ntz"))
    if MONTH_COLUMN in readings.columns:
        month = F.col(MONTH_COLUMN)
        cond = cond & (month >= start[:7] if start else F.lit(True)) & (month <= end[:7] if end else F.lit(True))
    return readings.where(cond).drop(MONTH_COLUMN).orderBy("building_id", "timestamp", "reading_id")


SAMPLE_COLUMNS = (
    "reading_id", "building_id", "timestamp", "energy_kwh", "demand_kw", "temperature_celsius",
    "humidity_percent", "is_peak_flag", "quality_flag", "source",
)


def sample_readings(readings: DataFrame, n: int = 100000) -> DataFrame:
    """The first ``n`` readings by reading id, ten columns: a bounded, reproducible extract.

    A top-k (``TakeOrderedAndProject``): each task keeps its own ``n`` smallest ids.
    """
    return readings.select(*SAMPLE_COLUMNS).orderBy("reading_id").limit(n)


def building_directory(buildings: DataFrame) -> DataFrame:
    """Every building with name, type, floor area and city, exactly as stored."""
    return buildings.select(
        "building_id", "building_name", "building_type", "floor_area_m2", "city"
    ).orderBy("building_id")


READINGS_SLICE_SQL = """
SELECT * FROM energy_readings WHERE building_id IN (1, 2) AND timestamp >= TIMESTAMP '2024-01-01 00:00:00'
ORDER BY building_id, timestamp, reading_id
"""

SAMPLE_READINGS_SQL = f"""
SELECT {", ".join(SAMPLE_COLUMNS)} FROM energy_readings ORDER BY reading_id LIMIT 100000
"""

BUILDING_DIRECTORY_SQL = """
SELECT building_id, building_name, building_type, floor_area_m2, city FROM buildings ORDER BY building_id
"""
