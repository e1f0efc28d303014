"""Support conversations: tweets linked by replies, and how soon support first answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import parse_tweet_time
from tidemark.operators.components import connected_components


def reply_links(tweets: DataFrame) -> DataFrame:
    """(a, b): each tweet and the one it replies to, where that one is in the table."""
    replied = F.regexp_extract("in_response_to_tweet_id", r"^([0-9]+)(\.0)?$", 1).try_cast("bigint")
    ids = F.col("tweet_id").try_cast("bigint")
    links = tweets.select(ids.alias("a"), replied.alias("b")).where("a is not null and b is not null")
    return links.join(tweets.select(ids.alias("b")), "b", "left_semi")


def support_conversations(tweets: DataFrame) -> DataFrame:
    """One row per conversation: (conversation_id, tweets, asked_at, answer_seconds).

    Tweets linked over any number of replies belong together, loops included;
    the lowest tweet_id names the conversation. ``asked_at`` is when a customer
    first wrote and ``answer_seconds`` how long after it support did; null when
    that never happened or no time can be read. Times are UTC.
    """
    number = F.col("tweet_id").try_cast("bigint")
    members = connected_components(reply_links(tweets))
    said = tweets.select(number.alias("node"), "tweet_id", "inbound", parse_tweet_time("created_at").alias("at"))
    grouped = said.join(members, "node", "left").withColumn("conversation", F.coalesce("component", "node"))
    asked = F.min(F.when(F.col("inbound") == "True", F.col("at")))
    # The first answer depends on when the customer asked, so each conversation's times are compared with that.
    first = grouped.groupBy("conversation").agg(
        F.min_by("tweet_id", "node").alias("conversation_id"), F.count(F.lit(1)).alias("tweets"), asked.alias("asked_at")
    )
    answers = grouped.where("inbound = 'False' and at is not null").select("conversation", "at")
    answered = (
        answers.join(first.select("conversation", "asked_at"), "conversation")
        .where("at >= asked_at")
        .groupBy("conversation")
        .agg(F.min("at").alias("answered_at"))
    )
    seconds = F.timestamp_diff("SECOND", F.col("asked_at"), F.col("answered_at"))
    return first.join(answered, "conversation", "left").select(
        "conversation_id", "tweets", "asked_at", seconds.alias("answer_seconds")
    )
