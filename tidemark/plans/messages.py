"""Support-message stream: publishing tweets as JSON records and decoding them.

Producer side: every tweet gets a send time (a fixed start plus 70 ms per
position in tweet-id order) written 'EEE MMM dd HH:mm:ss.SSSSSS yyyy', and is
encoded as a JSON object of its seven text fields. Records go to a topic.

Consumer side: each received record is decoded, classified ('ok',
'bad_json', 'no_created_at', 'bad_created_at') and, when ok, given its event
time and the label of its minute. Only the message's own time decides the
minute, so a late message lands in its earlier minute.

A topic here is a folder of Parquet record files with the columns
(topic_partition, topic_offset, record_ts, value), the shape a Kafka
subscription yields; ``spark.readStream`` tails the folder. Everything is
stateless, so the stream needs no watermark and late data is accepted for
ever.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import format_message_time, minute_label, parse_message_time
from tidemark.operators.ranking import number_rows

# Keys of a tweet record, in the order the producer writes them.
TWEET_FIELDS = [
    "tweet_id",
    "author_id",
    "inbound",
    "created_at",
    "text",
    "response_tweet_id",
    "in_response_to_tweet_id",
]

# Send time of the first tweet and the spacing between consecutive tweets.
SEND_START = dt.datetime(2024, 1, 1)
SEND_STEP_MS = 70

TOPIC_SCHEMA = "topic_partition int, topic_offset bigint, record_ts timestamp_ntz, value string"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MESSAGE_SCHEMA = ", ".join(f"{f} string" for f in TWEET_FIELDS)


def send_times(tweets: DataFrame) -> DataFrame:
    """Add ``k`` (1-based rank by numeric tweet_id) and ``sent_at``, its send time."""
    keyed = tweets.withColumn("_num", F.col("tweet_id").try_cast("decimal(38,0)"))
    ranked = number_rows(keyed, ["_num", "tweet_id"], "k").drop("_num")
    start = F.lit(SEND_START).cast("timestamp_ntz")
    return ranked.withColumn("sent_at", F.timestamp_add("MILLISECOND", (F.col("k") - 1) * SEND_STEP_MS, start))


def encode_tweet(tweets: DataFrame) -> DataFrame:
    """(k, tweet_id, value): each tweet as a JSON object, created_at replaced by its send time.

    Null fields are written as empty strings, so every record has all seven keys.
    """
    stamped = send_times(tweets)
    fields = [
        (format_message_time("sent_at") if f == "created_at" else F.coalesce(F.col(f), F.lit(""))).alias(f)
        for f in TWEET_FIELDS
    ]
    return stamped.select("k", "tweet_id", F.to_json(F.struct(*fields)).alias("value"))


def publish_tweets(tweets: DataFrame) -> DataFrame:
    """(tweet_id, value) in publishing order."""
    return encode_tweet(tweets).orderBy("k").select("tweet_id", "value")


def publish_to_topic(encoded: DataFrame, topic_path: str, partition: int = 0) -> None:
    """Append encoded tweets to a topic folder as records without key.

    Offsets follow the tweet order (k - 1); the record time is the send time.
    """
    records = encode_tweet_records(encoded, partition)
    records.sortWithinPartitions("topic_offset").write.mode("append").parquet(topic_path)


def encode_tweet_records(encoded: DataFrame, partition: int = 0) -> DataFrame:
    return encoded.select(
        F.lit(partition).cast("int").alias("topic_partition"),
        (F.col("k") - 1).alias("topic_offset"),
        F.timestamp_add("MILLISECOND", (F.col("k") - 1) * SEND_STEP_MS, F.lit(SEND_START).cast("timestamp_ntz")).alias("record_ts"),
        F.col("value"),
    )


def is_json_object(value: Column) -> Column:
    """Whether a text is one JSON object by the letter of the standard, with nothing after it.

    Keys may repeat. The parser ignores what follows a complete value, so the
    text is read twice: as the one entry of an array, and as a field with
    another field after it. Text after the object breaks one of the two.
    """
    entries = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string, string>>", STRICT_JSON)
    between = F.from_json(
        F.concat(F.lit('{"value":'), value, F.lit(',"end":"end"}')), "value map<string, string>, end string", STRICT_JSON
    )
    return F.coalesce((F.size(entries) == 1) & between["value"].isNotNull() & (between["end"] == "end"), F.lit(False))


def decode_value(value: Column) -> dict[str, Column]:
    """Fields and status of one JSON record value."""
    is_object = is_json_object(value)
    parsed = F.from_json(value, MESSAGE_SCHEMA)
    author = F.when(is_object, parsed["author_id"])
    created = F.when(is_object, parsed["created_at"])
    text = F.when(is_object, parsed["text"])
    status = (
        F.when(value.isNull() | ~is_object, F.lit("bad_json"))
        .when(created.isNull(), F.lit("no_created_at"))
        .when(parse_message_time(created).isNull(), F.lit("bad_created_at"))
        .otherwise(F.lit("ok"))
    )
    return {"author_id": author, "created_at": created, "text": text, "status": status}


def decode_messages(records: DataFrame) -> DataFrame:
    """One row per record: position, author_id, created_at, text and status."""
    d = decode_value(F.col("value"))
    return records.select(
        "topic_partition",
        "topic_offset",
        d["author_id"].alias("author_id"),
        d["created_at"].alias("created_at"),
        d["text"].alias("text"),
        d["status"].alias("status"),
    )


def bucket_decoded(decoded: DataFrame) -> DataFrame:
    """Ok messages with event_time and minute label added; other rows dropped."""
    event_time = parse_message_time("created_at")
    return (
        decoded.where(F.col("status") == "ok")
        .withColumn("event_time", event_time)
        .withColumn("minute", minute_label("event_time"))
    )


def bucket_by_minute(records: DataFrame) -> DataFrame:
    """(topic_partition, topic_offset, event_time, minute) of every decodable record."""
    return bucket_decoded(decode_messages(records)).select("topic_partition", "topic_offset", "event_time", "minute")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All records of a topic folder (or file pattern) as a batch DataFrame."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def read_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """(tweet_id, value) of the records in a topic folder, in offset order."""
    records = read_topic(spark, topic_path)
    return records.orderBy("topic_partition", "topic_offset").select(
        F.get_json_object("value", "$.tweet_id").alias("tweet_id"), "value"
    )
