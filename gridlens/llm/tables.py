"""Reading documents and keeping intermediate tables on storage that every executor reaches."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import configure, workspace


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus table ``documents`` of a folder."""
    configure(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """Only ``doc_id``, ``text`` and the columns named; a missing text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


#: Folders that ``stored`` wrote in this process, by the table read from each: the only ones that ``discard`` removes.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: Rows of a table that every task may get whole; a longer one is joined by a shuffle.
MOST_SENT = 4_000_000


def sendable(table: DataFrame) -> DataFrame:
    """A stored table of a few numbers a row, marked for broadcast if its rows are few enough to send to every task."""
    return F.broadcast(table) if table.count() <= MOST_SENT else table


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh folder under the shared checkpoint folder and read it back.

    Later steps then start from files, so a lost executor never makes Spark
    repeat what came before.
    """
    spark = frame.sparkSession
    path = workspace(spark, name)
    frame.write.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables made by ``stored``, once nothing that is still to run reads them."""
    for table in tables:
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which is set to suit the size of its tables."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
