"""Fixed layouts of raw and prepared trips.

Raw trip files are positional CSV without a header, so their schemas are
fixed here rather than inferred. Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
COORD = DecimalType(18, 14)

# Raw trips with fares: 17 positional columns.
FARE_TRIP_SCHEMA = StructType(
    [
        StructField("medallion", StringType()),
        StructField("hack_license", StringType()),
        StructField("pickup_datetime", TimestampType()),
        StructField("dropoff_datetime", TimestampType()),
        StructField("trip_time_in_secs", IntegerType()),
        StructField("trip_distance", MONEY),
        StructField("pickup_longitude", COORD),
        StructField("pickup_latitude", COORD),
        StructField("dropoff_longitude", COORD),
        StructField("dropoff_latitude", COORD),
        StructField("payment_type", StringType()),
        StructField("fare_amount", MONEY),
        StructField("surcharge", MONEY),
        StructField("mta_tax", MONEY),
        StructField("tip_amount", MONEY),
        StructField("tolls_amount", MONEY),
        StructField("total_amount", MONEY),
    ]
)
FARE_TRIP_COLUMNS = tuple(f.name for f in FARE_TRIP_SCHEMA.fields)

# Raw trips without fares: 13 positional columns.
PLAIN_TRIP_SCHEMA = StructType(
    [
        StructField("medallion", StringType()),
        StructField("hack_license", StringType()),
        StructField("vendor_id", StringType()),
        StructField("rate_code", StringType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pickup_datetime", TimestampType()),
        StructField("dropoff_datetime", TimestampType()),
        StructField("trip_time_in_secs", IntegerType()),
        StructField("trip_distance", MONEY),
        StructField("pickup_longitude", COORD),
        StructField("pickup_latitude", COORD),
        StructField("dropoff_longitude", COORD),
        StructField("dropoff_latitude", COORD),
    ]
)
PLAIN_TRIP_COLUMNS = tuple(f.name for f in PLAIN_TRIP_SCHEMA.fields)

# Raw trip lines as a table: file name, line number and the 13 fields as text.
TRIP_LINE_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType())]
    + [StructField(name, StringType()) for name in PLAIN_TRIP_COLUMNS]
)

# Columns of the fare layout that preparation drops to save storage.
TRIMMED_FARE_COLUMNS = ("trip_distance", "surcharge", "mta_tax", "tolls_amount")

CELL_COLUMNS = ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")
DERIVED_COLUMNS = CELL_COLUMNS + ("day_of_week", "pickup_date")

PREPARED_FARE_COLUMNS = tuple(c for c in FARE_TRIP_COLUMNS if c not in TRIMMED_FARE_COLUMNS) + DERIVED_COLUMNS
PREPARED_PLAIN_COLUMNS = ("source_file", "line_no") + PLAIN_TRIP_COLUMNS + DERIVED_COLUMNS

PREPARED_FARE_SCHEMA = StructType(
    [f for f in FARE_TRIP_SCHEMA.fields if f.name not in TRIMMED_FARE_COLUMNS]
    + [StructField(c, LongType()) for c in CELL_COLUMNS]
    + [StructField("day_of_week", IntegerType()), StructField("pickup_date", DateType())]
)

PREPARED_PLAIN_SCHEMA = StructType(
    TRIP_LINE_SCHEMA.fields[:2] + PLAIN_TRIP_SCHEMA.fields + PREPARED_FARE_SCHEMA.fields[-len(DERIVED_COLUMNS) :]
)

# Column names used by older prepared tables (Spanish and half-English ones),
# mapped to the names used throughout this package.
LEGACY_COLUMN_NAMES = {
    "medallon": "medallion",
    "licencia": "hack_license",
    "hora_subida": "pickup_datetime",
    "hora_bajada": "dropoff_datetime",
    "duracion_viaje_seg": "trip_time_in_secs",
    "distancia_viaje": "trip_distance",
    "longitud_subida": "pickup_longitude",
    "latitud_subida": "pickup_latitude",
    "longitud_bajada": "dropoff_longitude",
    "latitud_bajada": "dropoff_latitude",
    "tipo_pago": "payment_type",
    "tarifa": "fare_amount",
    "recargo": "surcharge",
    "tasas": "mta_tax",
    "propina": "tip_amount",
    "peaje": "tolls_amount",
    "cantidad_total": "total_amount",
    "cuad_latitud_subida": "pickup_y",
    "cuad_longitud_subida": "pickup_x",
    "cuad_latitud_bajada": "dropoff_y",
    "cuad_longitud_bajada": "dropoff_x",
    "dia_semana": "day_of_week",
    "cuad_pickup_latitude": "pickup_y",
    "cuad_pickup_longitude": "pickup_x",
    "cuad_dropoff_latitude": "dropoff_y",
    "cuad_dropoff_longitude": "dropoff_x",
}


def canonical_columns(df: DataFrame) -> DataFrame:
    """Rename legacy column names to the canonical ones; others pass through."""
    renames = {c: LEGACY_COLUMN_NAMES[c] for c in df.columns if c in LEGACY_COLUMN_NAMES}
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str], what: str) -> None:
    """Raise a clear error when a job's input lacks columns it needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs columns {missing}; the input has {df.columns}")
