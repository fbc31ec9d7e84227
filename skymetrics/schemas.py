"""Declared schemas of every record the jobs read or write.

Nothing is inferred: payloads and messages are parsed with these schemas, so
a mistyped field becomes null instead of changing a column's type.
"""

from pyspark.sql import types as T

# Landed response of the weather API: requested city, HTTP status, raw body
# and the UTC time of the request.
RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The parts of a successful response body that the jobs read.
PAYLOAD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("timezone", T.IntegerType()),
    T.StructField("sys", T.StructType([T.StructField("country", T.StringType())])),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.FloatType()),
        T.StructField("feels_like", T.FloatType()),
        T.StructField("temp_min", T.FloatType()),
        T.StructField("temp_max", T.FloatType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
    ])),
    T.StructField("visibility", T.StringType()),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.FloatType()),
        T.StructField("deg", T.IntegerType()),
    ])),
    T.StructField("rain", T.StructType([T.StructField("1h", T.FloatType())])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]))),
])

# Key presence view of a body: nested objects as maps of raw JSON text, so a
# key that is present with a null value can be told apart from an absent one.
PAYLOAD_KEYS = T.MapType(T.StringType(), T.StringType())

# Broker message, in the layout of Spark's Kafka source.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

OBSERVATION_FIELDS = [
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("temperature", T.FloatType()),
    ("feels_like", T.FloatType()),
    ("temp_min", T.FloatType()),
    ("temp_max", T.FloatType()),
    ("pressure", T.IntegerType()),
    ("humidity", T.IntegerType()),
    ("visibility", T.StringType()),
    ("wind_speed", T.FloatType()),
    ("wind_deg", T.IntegerType()),
    ("rain_1h", T.FloatType()),
    ("cloud_coverage", T.IntegerType()),
    ("description", T.StringType()),
    ("icon", T.StringType()),
    ("timestamp", T.TimestampType()),
]

# Typed observation: the sixteen fields of one reading.
OBSERVATION = T.StructType([T.StructField(n, t) for n, t in OBSERVATION_FIELDS])

# Stored observation columns: the reading without its icon.
STORED_OBSERVATION_COLUMNS = [n for n, _ in OBSERVATION_FIELDS if n != "icon"]

# Observation message value as sent: the reading time is text.
OBSERVATION_MESSAGE = T.StructType(
    [T.StructField(n, T.StringType() if n == "timestamp" else t) for n, t in OBSERVATION_FIELDS])

METRICS_COLUMNS = ["city", "timestamp", "heat_index", "dew_point", "wind_chill"]

METRICS_MESSAGE = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("heat_index", T.FloatType()),
    T.StructField("dew_point", T.FloatType()),
    T.StructField("wind_chill", T.FloatType()),
])

HOURLY_MEASURES = ["avg_temperature", "min_temperature", "max_temperature",
                   "avg_humidity", "min_humidity", "max_humidity"]

HOURLY_MESSAGE = T.StructType([
    T.StructField("window", T.StructType([
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
    ])),
    T.StructField("city", T.StringType()),
    T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("min_temperature", T.FloatType()),
    T.StructField("max_temperature", T.FloatType()),
    T.StructField("avg_humidity", T.DoubleType()),
    T.StructField("min_humidity", T.IntegerType()),
    T.StructField("max_humidity", T.IntegerType()),
])

HOURLY_COLUMNS = ["city", "window_start", "window_end"] + HOURLY_MEASURES
