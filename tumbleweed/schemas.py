"""Declared schemas. Nothing in tumbleweed infers a schema from data."""

from pyspark.sql import types as T

# A raw record of the input topic, as landed.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# One decoded sensor reading; the four fields of the wire format.
READING_SCHEMA = T.StructType(
    [
        T.StructField("type_id", T.IntegerType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)

# The device-type dimension.
DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("type_name", T.StringType()),
    ]
)

# Upsert batches for the dimension.
DIMENSION_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

# A changelog of readings: diff +1 adds a reading, -1 withdraws one earlier copy.
CORRECTION_SCHEMA = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("type_id", T.IntegerType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("diff", T.ByteType()),
    ]
)

# Partial per-minute states shipped by edge gateways.
PARTIAL_STATE_SCHEMA = T.StructType(
    [
        T.StructField("partial_id", T.LongType()),
        T.StructField("gateway", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("type_id", T.IntegerType()),
        T.StructField("humidity_values", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_sum", T.DoubleType()),
        T.StructField("temperature_count", T.LongType()),
    ]
)

# What a gateway says it sent in one minute for one device type.
GATEWAY_STATE_SCHEMA = T.StructType(
    [
        T.StructField("state_id", T.LongType()),
        T.StructField("gateway", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("type_id", T.IntegerType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("temperature_sum", T.DoubleType()),
        T.StructField("humidity_values", T.ArrayType(T.DoubleType())),
    ]
)

# One result row of a windowed rollup.
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_time", T.StringType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("median_humidity", T.DoubleType()),
    ]
)

# Mergeable median state: how often each value occurred in a group.
MEDIAN_STATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("type_name", T.StringType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("n", T.LongType()),
    ]
)
