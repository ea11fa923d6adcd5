"""Reading a table from a relational database in parallel key ranges (an in-process Derby database, no server)."""

from pyspark.sql import functions as F

from gridlens.sources.tables import read_jdbc

URL = "jdbc:derby:memory:gridlens_jdbc_test;create=true"
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_partitioned_read_returns_every_row_once(spark):
    rows = spark.range(1, 1001).select(
        F.col("id").alias("reading_id"), (F.col("id") % 7).alias("building_id"), (F.col("id") * 0.5).alias("energy_kwh")
    )
    rows.write.format("jdbc").option("url", URL).option("dbtable", "READINGS").options(**DRIVER).mode("overwrite").save()
    back = read_jdbc(spark, URL, "READINGS", DRIVER, partition_column="READING_ID", lower_bound=1, upper_bound=1000, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    got = sorted((int(r[0]), int(r[1]), float(r[2])) for r in back.collect())
    assert got == sorted((int(r[0]), int(r[1]), float(r[2])) for r in rows.collect())
