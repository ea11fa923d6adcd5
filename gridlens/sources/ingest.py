"""Batch ingest of raw portfolio deliveries into tables.

Every delivery is read with an explicit declared schema (plus the older
alias names of two reading columns), conformed to the declared names and
types, stripped of rows without a primary key (or, for readings, without a
timestamp), and written with ``overwrite``, so a rerun replaces the table
instead of adding a second copy. Nothing else is changed: duplicates,
dangling references, text variants and sentinel values are kept.

The readings table is partitioned by month of ``timestamp`` and clustered by
building and time (``write_clustered``).
"""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridlens import schemas
from gridlens.sources.tables import MONTH_COLUMN, table_path

#: Readings of one file, about 100 MB: large enough to read in one go, small enough to sort in one task.
FILE_ROWS = 4_000_000

REFERENCE_TABLES = tuple(t for t in schemas.TABLES if t != "energy_readings")


def read_schema(table: str) -> StructType:
    """The declared schema of ``table`` followed by its alias columns, typed like the columns they stand for."""
    declared = schemas.schema(table)
    types = {f.name: f.dataType for f in declared.fields}
    extra = [StructField(old, types[new], True) for old, new in schemas.COLUMN_ALIASES.get(table, {}).items()]
    return StructType(declared.fields + extra)


def read_delivery(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A delivery read with the declared schema; absent columns come back NULL."""
    return spark.read.schema(read_schema(table)).parquet(path)


def conform_delivery(df: DataFrame, table: str, load_time: datetime.datetime) -> DataFrame:
    """Declared columns in declared order: alias values fill their column, NULL ``created_at`` becomes ``load_time``."""
    aliases = {new: old for old, new in schemas.COLUMN_ALIASES.get(table, {}).items()}
    columns = []
    for field in schemas.schema(table).fields:
        value = F.col(field.name)
        if field.name in aliases and aliases[field.name] in df.columns:
            value = F.coalesce(value, F.col(aliases[field.name]))
        if field.name == "created_at":
            value = F.coalesce(value, F.lit(load_time).cast(field.dataType))
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def acceptance(table: str) -> Column:
    """Rows kept: primary key present, plus the declared not-null columns that identify a row."""
    cond = F.col(schemas.primary_key(table)).isNotNull()
    for rule_table, column in schemas.NOT_NULL_RULES:
        if rule_table == table:
            cond = cond & F.col(column).isNotNull()
    return cond


@dataclass
class IngestReport:
    table: str
    rows_written: int
    rows_rejected: int


def _rejected(df: DataFrame, table: str) -> int:
    """Rows failing ``acceptance``: a scan of the few columns the rule reads (Parquet column pruning)."""
    return df.where(~acceptance(table)).count()


def write_clustered(
    df: DataFrame,
    path: str,
    time_col: str = "timestamp",
    key: str = "building_id",
    file_rows: int = FILE_ROWS,
    month_col: str = MONTH_COLUMN,
) -> None:
    """Write ``df`` partitioned by month of ``time_col`` and clustered by ``key`` and time, replacing ``path``.

    Rows are range-partitioned on (month, key, time), so each task writes one
    contiguous slice, and sorted within it, so Parquet min/max statistics on
    ``key`` and ``time_col`` let filters on either skip most row groups. The
    number of tasks follows from the number of rows, so files hold about
    ``file_rows`` rows (less where a month ends) however large the table is.
    """
    parts = math.ceil(max(df.count(), 1) / file_rows)
    laid_out = (
        df.withColumn(month_col, F.date_format(time_col, "yyyy-MM"))
        .repartitionByRange(parts, month_col, key, time_col)
        .sortWithinPartitions(month_col, key, time_col)
    )
    laid_out.write.mode("overwrite").partitionBy(month_col).parquet(path)


def ingest_readings(
    spark: SparkSession,
    source: str,
    target: str,
    load_time: datetime.datetime | None = None,
    file_rows: int = FILE_ROWS,
) -> IngestReport:
    """Read, conform, check and write the readings delivery at ``source`` as the table at ``target``."""
    load_time = load_time or datetime.datetime.now().replace(microsecond=0)
    conformed = conform_delivery(read_delivery(spark, source, "energy_readings"), "energy_readings", load_time)
    write_clustered(conformed.where(acceptance("energy_readings")), target, file_rows=file_rows)
    written = spark.read.parquet(target).count()
    return IngestReport("energy_readings", written, _rejected(conformed, "energy_readings"))


READINGS_INGEST_SQL = """
SELECT * FROM energy_readings WHERE reading_id IS NOT NULL AND timestamp IS NOT NULL
"""


def _reference_ingest_sql() -> str:
    parts = []
    for table in REFERENCE_TABLES:
        cond = f"{schemas.primary_key(table)} IS NOT NULL"
        for rule_table, column in schemas.NOT_NULL_RULES:
            if rule_table == table:
                cond += f" AND {column} IS NOT NULL"
        parts.append(f"SELECT '{table}' AS table_name, COUNT(*) AS rows_written FROM {table} WHERE {cond}")
    return "\nUNION ALL\n".join(parts) + "\nORDER BY table_name"


REFERENCE_TABLES_INGEST_SQL = _reference_ingest_sql()


def read_readings_table(spark: SparkSession, target: str, months: bool = False) -> DataFrame:
    """The written readings table in declared columns, followed by the month it is partitioned by if ``months`` is set."""
    columns = schemas.schema("energy_readings")
    stored = spark.read.schema(StructType(columns.fields + [StructField(MONTH_COLUMN, StringType())])).parquet(target)
    return stored if months else stored.drop(MONTH_COLUMN)


def ingest_reference_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    load_time: datetime.datetime | None = None,
    tables: tuple[str, ...] = REFERENCE_TABLES,
) -> list[IngestReport]:
    """Ingest each reference table of ``source_dir`` into ``target_dir/<table>``; one report per table."""
    load_time = load_time or datetime.datetime.now().replace(microsecond=0)
    reports = []
    for table in tables:
        conformed = conform_delivery(read_delivery(spark, table_path(source_dir, table), table), table, load_time)
        path = f"{target_dir.rstrip('/')}/{table}"
        conformed.where(acceptance(table)).write.mode("overwrite").parquet(path)
        reports.append(IngestReport(table, spark.read.parquet(path).count(), _rejected(conformed, table)))
    return reports


def reports_frame(spark: SparkSession, reports: list[IngestReport]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table, r.rows_written, r.rows_rejected) for r in reports],
        "table_name string, rows_written bigint, rows_rejected bigint",
    )
