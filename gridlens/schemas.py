"""Declared schemas of the eight portfolio tables.

Each table's first column is its primary key. ``building_id`` outside
``buildings`` is a nullable reference to ``buildings.building_id``; every
table ends with ``created_at``, the load time of the row.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Spark DDL of each table, in table order.
TABLE_DDL = {
    "buildings": (
        "building_id BIGINT, building_name STRING, address STRING, city STRING, state STRING, "
        "country STRING, building_type STRING, floor_area_m2 DECIMAL(10,2), construction_year INT, "
        "occupancy_rate DECIMAL(5,2), hvac_type STRING, created_at TIMESTAMP_NTZ"
    ),
    "energy_readings": (
        "reading_id BIGINT, building_id BIGINT, timestamp TIMESTAMP_NTZ, energy_kwh DECIMAL(10,3), "
        "demand_kw DECIMAL(10,3), temperature_celsius DECIMAL(5,2), humidity_percent DECIMAL(5,2), "
        "is_peak_flag BOOLEAN, quality_flag STRING, source STRING, created_at TIMESTAMP_NTZ"
    ),
    "energy_tariffs": (
        "tariff_id BIGINT, building_id BIGINT, tariff_name STRING, effective_from DATE, effective_to DATE, "
        "price_per_kwh DECIMAL(10,4), peak_price_per_kwh DECIMAL(10,4), offpeak_price_per_kwh DECIMAL(10,4), "
        "daily_fixed_fee DECIMAL(10,2), demand_charge_per_kwh DECIMAL(10,2), currency STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "peak_demand": (
        "peak_id BIGINT, building_id BIGINT, peak_date DATE, peak_start_time STRING, peak_end_time STRING, "
        "energy_kwh DECIMAL(12,3), demand_kw DECIMAL(10,3), cost_impact_eur DECIMAL(12,2), "
        "created_at TIMESTAMP_NTZ"
    ),
    "weather_data": (
        "weather_id BIGINT, building_id BIGINT, weather_date DATE, temperature_avg DECIMAL(5,2), "
        "temperature_min DECIMAL(5,2), temperature_max DECIMAL(5,2), humidity_avg DECIMAL(5,2), "
        "precipitation DECIMAL(10,2), wind_speed DECIMAL(5,2), weather_condition STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "building_metadata": (
        "metadata_id BIGINT, building_id BIGINT, occupancy_type STRING, occupancy_hours_per_day DECIMAL(5,2), "
        "number_of_occupants INT, lighting_type STRING, lighting_power_kw DECIMAL(10,3), "
        "equipment_power_kw DECIMAL(10,3), hvac_type STRING, hvac_capacity_kw DECIMAL(10,3), notes STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "energy_forecasts": (
        "forecast_id BIGINT, building_id BIGINT, forecast_timestamp TIMESTAMP_NTZ, forecast_horizon STRING, "
        "forecast_energy_kwh DECIMAL(12,3), forecast_demand_kw DECIMAL(10,3), model_name STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "anomalies": (
        "anomaly_id BIGINT, building_id BIGINT, reading_id BIGINT, anomaly_type STRING, severity STRING, "
        "description STRING, detected_at TIMESTAMP_NTZ, status STRING, cost_impact_eur DECIMAL(12,2), "
        "created_at TIMESTAMP_NTZ"
    ),
}

TABLES = tuple(TABLE_DDL)

# Older deliveries use the schema's short names for two reading columns.
COLUMN_ALIASES = {
    "energy_readings": {"temperature": "temperature_celsius", "humidity": "humidity_percent"},
}

# Columns that must be present in every delivery; the rest become NULL when absent.
REQUIRED_COLUMNS = {
    "buildings": ("building_id", "building_name"),
    "energy_readings": ("reading_id", "timestamp"),
    "energy_tariffs": ("tariff_id",),
    "peak_demand": ("peak_id",),
    "weather_data": ("weather_id",),
    "building_metadata": ("metadata_id",),
    "energy_forecasts": ("forecast_id",),
    "anomalies": ("anomaly_id",),
}

# Declared NOT NULL columns besides the primary keys.
NOT_NULL_RULES = (("buildings", "building_name"), ("energy_readings", "timestamp"))

# Declared maximum string lengths, in characters: (table, column, limit).
MAX_LENGTH_RULES = (
    ("buildings", "building_name", 100),
    ("buildings", "address", 200),
    ("buildings", "city", 50),
    ("buildings", "state", 50),
    ("buildings", "country", 50),
    ("buildings", "building_type", 50),
    ("buildings", "hvac_type", 50),
    ("energy_readings", "source", 50),
    ("energy_tariffs", "tariff_name", 100),
    ("energy_tariffs", "currency", 3),
    ("weather_data", "weather_condition", 50),
    ("building_metadata", "occupancy_type", 50),
    ("building_metadata", "lighting_type", 50),
    ("building_metadata", "hvac_type", 50),
    ("energy_forecasts", "forecast_horizon", 20),
    ("energy_forecasts", "model_name", 50),
    ("anomalies", "status", 20),
)


_SIMPLE_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _data_type(text: str) -> DataType:
    decimal = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", text)
    if decimal:
        return DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    return _SIMPLE_TYPES[text]


def schema(table: str) -> StructType:
    """The declared StructType of ``table``; all columns nullable, keys checked separately."""
    fields = []
    for column in re.split(r",\s*(?![^()]*\))", TABLE_DDL[table]):
        name, type_text = column.strip().split(" ", 1)
        fields.append(StructField(name, _data_type(type_text.strip()), True))
    return StructType(fields)


def primary_key(table: str) -> str:
    return schema(table).fieldNames()[0]
