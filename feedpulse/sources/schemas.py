"""Declared schemas of the inputs and of the tables the jobs write."""

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

MESSAGE_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

EXPERIMENTS = T.StructType([
    T.StructField("exp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("control_group", T.IntegerType()),
    T.StructField("treatment_group", T.IntegerType()),
    T.StructField("salt", T.StringType()),
    T.StructField("n_buckets", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

TABLES = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "experiments": EXPERIMENTS,
}

# The long-format slice table written by the daily ETL.
SLICES = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("messages_sent", T.LongType()),
    T.StructField("messages_received", T.LongType()),
    T.StructField("date", T.DateType()),
])

# One slot of the 15-minute monitor, as kept in the slot history table.
SLOT_METRICS = T.StructType([
    T.StructField("slot_start", T.TimestampNTZType()),
    T.StructField("n_users", T.LongType()),
    T.StructField("n_views", T.LongType()),
    T.StructField("n_likes", T.LongType()),
    T.StructField("n_mess_users", T.LongType()),
    T.StructField("n_mess_receivers", T.LongType()),
    T.StructField("n_messages", T.LongType()),
])
