"""A stream appended to a table that a batch wrote leaves the batch's readings in place."""

from gridlens.schemas import TABLE_DDL
from gridlens.streaming import readings


def test_appending_keeps_history_and_repeats_nothing(spark, scratch):
    columns = TABLE_DDL["energy_readings"]
    made = spark.range(30).selectExpr("id AS reading_id", "1L AS building_id", "make_timestamp_ntz(2024, 1 + int(id % 2), 3, int(id % 24), 0, 0) AS timestamp", "CAST(id AS DECIMAL(10,3)) AS energy_kwh")
    missing = [c.split()[0] for c in columns.replace("(10,3)", "").replace("(5,2)", "").split(", ") if c.split()[0] not in made.columns]
    kinds = {c.split()[0]: c.split()[1] for c in columns.split(", ")}
    full = made.selectExpr("*", *[f"CAST(NULL AS {kinds[c]}) AS {c}" for c in missing]).select(list(kinds))
    full.where("reading_id < 20").selectExpr("*", "date_format(timestamp, 'yyyy-MM') AS " + readings.MONTH_COLUMN).write.partitionBy(readings.MONTH_COLUMN).parquet(f"{scratch}/table")
    full.where("reading_id >= 15").write.parquet(f"{scratch}/arriving")
    for run in range(2):  # the second run stands for one that lost its progress and repeats every file
        readings.start_append(readings.read_stream(spark, f"{scratch}/arriving"), f"{scratch}/table", f"{scratch}/progress-{run}").awaitTermination()
        assert sorted(r.reading_id for r in spark.read.parquet(f"{scratch}/table").collect()) == list(range(30))
