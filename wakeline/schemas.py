"""Declared schemas of the position feed and the tables the pipeline writes.

Schemas are fixed: readers never infer types, so an empty folder or a
dirty file still yields the same columns.
"""

from pyspark.sql import types as T

# The 17 report columns in feed order, with the header names of the daily CSV files.
REPORT_FIELDS = [
    ("mmsi", T.StringType(), "MMSI"),
    ("base_date_time", T.TimestampType(), "BaseDateTime"),
    ("lat", T.DoubleType(), "LAT"),
    ("lon", T.DoubleType(), "LON"),
    ("sog", T.DoubleType(), "SOG"),
    ("cog", T.DoubleType(), "COG"),
    ("heading", T.DoubleType(), "Heading"),
    ("vessel_name", T.StringType(), "VesselName"),
    ("imo", T.StringType(), "IMO"),
    ("call_sign", T.StringType(), "CallSign"),
    ("vessel_type", T.IntegerType(), "VesselType"),
    ("status", T.IntegerType(), "Status"),
    ("length", T.DoubleType(), "Length"),
    ("width", T.DoubleType(), "Width"),
    ("draft", T.DoubleType(), "Draft"),
    ("cargo", T.StringType(), "Cargo"),
    ("transceiver", T.StringType(), "TransceiverClass"),
]

REPORT_COLUMNS = [name for name, _, _ in REPORT_FIELDS]
CSV_HEADER = [header for _, _, header in REPORT_FIELDS]

_SIMPLE_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "binary": T.BinaryType(),
}


def struct(ddl: str) -> T.StructType:
    """Schema from 'name type, ...' with simple types; works without a running session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[typ], True))
    return T.StructType(fields)


REPORTS = T.StructType([T.StructField(n, t, True) for n, t, _ in REPORT_FIELDS])

# Raw (bronze) table: every report plus its landing file and ingest run time.
RAW = T.StructType(
    REPORTS.fields
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)
RAW_COLUMNS = RAW.fieldNames()

# Validated (silver) table: one row per (mmsi, base_date_time).
SILVER_COLUMNS = [
    "mmsi", "base_date_time", "lat", "lon", "sog", "cog", "heading",
    "vessel_name", "vessel_type", "length", "width", "source_file",
    "event_date", "batch_at",
]
SILVER = T.StructType(
    [RAW[c] for c in SILVER_COLUMNS[:12]]
    + [
        T.StructField("event_date", T.DateType(), True),
        T.StructField("batch_at", T.TimestampType(), True),
    ]
)

QUARANTINE = T.StructType(
    RAW.fields
    + [
        T.StructField("reasons", T.StringType(), True),
        T.StructField("batch_at", T.TimestampType(), True),
    ]
)

TRACKS = struct(
    "event_date date, mmsi string, n_positions bigint, first_ts timestamp, last_ts timestamp, "
    "first_lat double, first_lon double, last_lat double, last_lon double, "
    "distance_km double, mean_sog double"
)
PRESENCE = struct(
    "event_date date, mmsi string, port string, country string, n_positions bigint, "
    "first_ts timestamp, last_ts timestamp"
)
TRAFFIC = struct(
    "event_date date, hour int, cell string, n_positions bigint, n_vessels bigint"
)
ANOMALIES = struct(
    "event_date date, mmsi string, n_positions bigint, mean_sog double, leg_speed double, "
    "speed_gap double, score double, is_anomaly boolean, status string, model_version string"
)
PUBLISH_MARKS = struct(
    "event_date date, last_batch_at timestamp, published_at timestamp"
)
SCORE_MARKS = struct("event_date date, revision string, published_at timestamp")
BATCH_BALANCE = struct(
    "batch_at timestamp, rows_in bigint, rows_valid bigint, rows_quarantined bigint, "
    "rows_inserted bigint"
)
INGEST_LOG = struct(
    "ingested_at timestamp, rows_before bigint, rows_after bigint, rows_added bigint"
)
PORTS = struct("port_id int, port string, country string, lat double, lon double")
