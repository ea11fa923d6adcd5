"""Recorded incidents against detector flags: several incidents on one reading count each."""


from gridlens.operators import anomalies


def test_overlap_counts_incidents(spark):
    flags = spark.createDataFrame(
        [(1, 10, -1), (2, 10, 1), (3, 10, 1), (4, 20, -1), (5, 20, None)],
        "reading_id long, building_id long, anomaly int",
    )
    # Made up for the test: two incidents on reading 1, one on a reading that does not exist.
    incidents = spark.createDataFrame(
        [(100, 1), (101, 1), (102, 3), (103, 99), (104, None)], "anomaly_id long, reading_id long"
    )
    rows = {r.building_id: r for r in anomalies.incident_overlap(flags, incidents).collect()}
    assert (rows[10].flagged_readings, rows[10].recorded_incidents, rows[10].recorded_and_flagged) == (1, 3, 2)
    assert rows[10].recorded_flagged_percent == 66.67
    assert (rows[20].flagged_readings, rows[20].recorded_incidents, rows[20].recorded_flagged_percent) == (1, 0, None)
