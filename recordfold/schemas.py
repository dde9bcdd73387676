"""Column lists and schemas shared by the readings jobs."""

from pyspark.sql import types as T

# Canonical reading columns, in table order.
READING_COLUMNS = [
    "number",
    "JPtime",
    "TEMP",
    "utctime",
    "RH",
    "ip",
    "PPM",
    "Temperature",
    "data",
    "index_name",
    "ms",
]

# The merge key of the canonical table.
READING_KEYS = ["number", "JPtime"]

# Columns that are merged independently once the key is fixed.
READING_VALUES = [c for c in READING_COLUMNS if c not in READING_KEYS]

# Measures coerced to double.
MEASURES = ["TEMP", "RH", "PPM", "Temperature"]

# Text fields passed through as their JSON text.
TEXT_FIELDS = ["ip", "data", "index_name", "ms"]

READING_SCHEMA = T.StructType(
    [
        T.StructField("number", T.StringType(), False),
        T.StructField("JPtime", T.TimestampNTZType(), False),
        T.StructField("TEMP", T.DoubleType()),
        T.StructField("utctime", T.TimestampNTZType()),
        T.StructField("RH", T.DoubleType()),
        T.StructField("ip", T.StringType()),
        T.StructField("PPM", T.DoubleType()),
        T.StructField("Temperature", T.DoubleType()),
        T.StructField("data", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("ms", T.StringType()),
    ]
)

# Every field of a raw reading is read as text: the dumps are loosely typed,
# and a string field keeps the JSON text of numbers and nested values.
RAW_SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in READING_COLUMNS])

# Envelope of one dump line. Only ``_source`` (and ``_index`` for index
# selection) is read; the corrupt-record column flags lines that do not parse.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("_index", T.StringType()),
        T.StructField("_source", RAW_SOURCE_SCHEMA),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# Envelope with ``_source`` kept as text, used to tell a malformed line from a
# line whose ``_source`` is not an object.
OPAQUE_ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("_index", T.StringType()),
        T.StructField("_source", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# Documents of the live index.
LIVE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("JPtime", T.StringType()),
        T.StructField("utctime", T.StringType()),
        T.StructField("TEMP", T.DoubleType()),
        T.StructField("RH", T.DoubleType()),
        T.StructField("PPM", T.DoubleType()),
        T.StructField("ip", T.StringType()),
        T.StructField("index_name", T.StringType()),
    ]
)

DUMP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

BULK_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("action_no", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("op_type", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error_type", T.StringType()),
        T.StructField("error_reason", T.StringType()),
        T.StructField("responded_at", T.TimestampNTZType()),
    ]
)
