"""Column names and Spark schemas of the telemetry tables."""

from __future__ import annotations

from pyspark.sql import types as T

UNIT = "unit_number"
CYCLE = "time_cycles"
RECEIVED = "received_at"
LABEL = "RUL"
KEYS = (UNIT, CYCLE)

# Measurement columns of every telemetry table, in table and file order: three
# operating settings, then the 21 sensors.
SETTINGS = ("setting_1", "setting_2", "setting_3")
SENSORS = (
    "T2", "T24", "T30", "T50", "P2", "P15", "P30",
    "Nf", "Nc", "epr", "Ps30", "phi", "NRf", "NRc",
    "BPR", "farB", "htBleed", "Nf_dmd", "PCNfR_dmd", "W31", "W32",
)
MEASUREMENTS = SETTINGS + SENSORS

TELEMETRY_COLUMNS = KEYS + MEASUREMENTS

TELEMETRY_SCHEMA = T.StructType(
    [T.StructField(UNIT, T.LongType()), T.StructField(CYCLE, T.LongType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]
)

SERVICE_SCHEMA = T.StructType(
    TELEMETRY_SCHEMA.fields + [T.StructField(RECEIVED, T.TimestampNTZType())]
)

TRUTH_SCHEMA = T.StructType(
    [T.StructField(UNIT, T.LongType()), T.StructField(LABEL, T.LongType())]
)

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Workflow defaults: the label cap, the warning line,
# the rolling window length (current point plus four before it), the
# lifespan histogram bin width and the sliding-window length.
DEFAULT_CAP = 120
DEFAULT_WARNING = 30
DEFAULT_ROLLING_POINTS = 5
DEFAULT_BIN_WIDTH = 10
DEFAULT_SEQUENCE_LENGTH = 10
