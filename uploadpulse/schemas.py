"""Declared schemas of the input and derived tables.

Schemas are fixed up front: nothing is inferred, and a file that does not
match fails the read instead of silently changing types.
"""

from pyspark.sql import types as T

MEDIA = T.MapType(T.StringType(), T.LongType())

# The 15 fields an upload event carries on the wire, in producer order.
EVENT_FIELDS = [
    T.StructField("ts_ns", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("media", MEDIA),
    T.StructField("country", T.StringType()),
    T.StructField("url_by_media", MEDIA),
    T.StructField("event", T.StringType()),
    T.StructField("attempt_id", T.StringType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("up_ts", T.LongType()),
    T.StructField("is_created", T.BooleanType()),
    T.StructField("origin_id", T.StringType()),
    T.StructField("data", T.StringType()),
]
EVENT_COLUMNS = [f.name for f in EVENT_FIELDS]

UPLOAD_EVENTS = T.StructType(EVENT_FIELDS + [T.StructField("arrived_at", T.TimestampType())])
UPLOAD_COLUMNS = [f.name for f in UPLOAD_EVENTS.fields]

EVENT_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

ASSIGNMENT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("current_offset", T.LongType()),
])

CONSUMER_STATUS = T.StructType([
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("host", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("consumer_id", T.StringType()),
    T.StructField("assignments", T.ArrayType(ASSIGNMENT)),
    T.StructField("last_poll_time", T.TimestampType()),
    T.StructField("num_messages_read", T.LongType()),
])

ITEM_STAT_WRITES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("stat", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

GAUGE_SAMPLES = T.StructType([
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("instance", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

ALERT_RULES = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("hold_seconds", T.IntegerType()),
    T.StructField("severity", T.StringType()),
    T.StructField("component", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("segments", T.ArrayType(T.StringType())),
])

LEGACY_MESSAGES = T.StructType([T.StructField(f.name, T.LongType() if f.name == "partition" else f.dataType) for f in EVENT_MESSAGES.fields])

TABLES = {
    "upload_events": UPLOAD_EVENTS,
    "event_corrections": UPLOAD_EVENTS,
    "legacy_messages": LEGACY_MESSAGES,
    "event_messages": EVENT_MESSAGES,
    "consumer_status": CONSUMER_STATUS,
    "item_stat_writes": ITEM_STAT_WRITES,
    "gauge_samples": GAUGE_SAMPLES,
    "alert_rules": ALERT_RULES,
}

ATTRIBUTES = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("media", MEDIA),
    T.StructField("country", T.StringType()),
    T.StructField("url_by_media", MEDIA),
])

STATUSES = T.StructType([
    T.StructField("ts", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("is_created", T.BooleanType()),
    T.StructField("up_ts", T.LongType()),
])

FACT_COLUMNS = ["date_create", "item_id", "company_id", "country", "origin", "is_created", "attempt", "full_time"]
FACTS = T.StructType([
    T.StructField("date_create", T.TimestampType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("is_created", T.BooleanType()),
    T.StructField("attempt", T.LongType()),
    T.StructField("full_time", T.DoubleType()),
])
FACT_KEY = ["item_id", "company_id", "country", "origin"]

ROLLUP_COLUMNS = ["month_ts", "company_id", "country", "first_time", "media", "categories", "origins",
                  "attempt_time_mean", "attempt_time_stddev", "full_time_mean", "full_time_stddev"]
CHANGE_LOG_COLUMNS = ["day_ts", "company_id", "country", "origins", "item_origins", "try_item_origins"]
