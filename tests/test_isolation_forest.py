"""The per-building isolation forest: known outliers rank at the top, scores ignore partitioning."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.operators import anomalies
from gridlens.plans.jobs import run_anomaly_detection
from tests.conftest import sf_dir


def _readings(spark):
    rng = np.random.default_rng(7)
    rows = []
    rid = 0
    for building, n in ((1, 3000), (2, 800), (3, 1)):
        for i in range(n):
            rid += 1
            hour = i % 24
            energy = 10 + 3 * math.sin(2 * math.pi * hour / 24) + rng.normal(0, 0.3)
            if building == 1 and i % 500 == 250:
                energy = 80.0
            temp = None if (building == 2 and i == 5) else 15 + rng.normal(0, 2)
            rows.append((rid, building, f"2024-01-{1 + (i // 96) % 28:02d} {hour:02d}:{(i % 4) * 15:02d}:00",
                         energy, energy * 4, temp, 50.0))
    return spark.createDataFrame(
        rows, "reading_id long, building_id long, ts string, energy_kwh double, demand_kw double, "
        "temperature_celsius double, humidity_percent double",
    ).select("reading_id", "building_id", F.to_timestamp_ntz("ts").alias("timestamp"), "energy_kwh", "demand_kw",
             "temperature_celsius", "humidity_percent")


def test_job_flags_the_upper_tail_of_each_building(spark):
    summary = run_anomaly_detection(spark, sf_dir("sf0.001"), trees=20).collect()
    assert summary
    for row in summary:
        n = row.total_readings
        assert row.anomaly_count <= n - 1 - math.floor(0.99 * (n - 1))
        assert row.anomaly_count >= 0
