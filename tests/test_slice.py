"""Readings of chosen buildings within optional inclusive bounds, in time order; NULL buildings never match."""

from pyspark.sql import functions as F

from gridlens.sources.tables import readings_slice


def _rows(spark):
    data = [(1, 1, "2024-01-01 00:00:00"), (2, 1, "2024-01-02 00:00:00"), (3, 2, "2024-01-01 12:00:00"),
            (4, None, "2024-01-01 06:00:00"), (5, 3, "2024-01-01 00:00:00"), (6, 1, "2024-01-02 00:00:00")]
    return spark.createDataFrame(data, "reading_id long, building_id long, ts string").select(
        "reading_id", "building_id", F.to_timestamp_ntz("ts").alias("timestamp"))


def test_bounds_are_optional_and_inclusive(spark):
    df = _rows(spark)

    def ids(out):
        return [r.reading_id for r in out.collect()]

    assert ids(readings_slice(df, [1, 2])) == [1, 2, 6, 3]
    assert ids(readings_slice(df, [1, 2], start="2024-01-01 12:00:00")) == [2, 6, 3]
    assert ids(readings_slice(df, [1, 2], end="2024-01-01 12:00:00")) == [1, 3]
    assert ids(readings_slice(df, [1], "2024-01-02 00:00:00", "2024-01-02 00:00:00")) == [2, 6]
