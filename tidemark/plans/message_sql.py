"""Reference SQL (DuckDB) for the message queries, over ``tweets`` and ``tweet_messages``.

A message time reads 'EEE MMM dd HH:mm:ss.SSSSSS yyyy' with English names;
the weekday is checked for shape only, the rest must be a real date and time.
"""

from __future__ import annotations

# Shape of a message time: weekday, month, day, time to the microsecond, year.
TIME_SHAPE = (
    "(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    "[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{6} [0-9]{4}"
)

DECODED = f"""
WITH valid AS (
    SELECT topic_partition, topic_offset, CASE WHEN json_valid(value) THEN value END AS value FROM tweet_messages
),
fields AS (
    SELECT topic_partition, topic_offset, coalesce(json_type(value) = 'OBJECT', false) AS is_object, value FROM valid
),
objects AS (
    SELECT topic_partition, topic_offset, is_object, CASE WHEN is_object THEN value END AS value FROM fields
),
parsed AS (
    SELECT topic_partition, topic_offset, is_object,
           value ->> 'author_id' AS author_id, value ->> 'created_at' AS created_at, value ->> 'text' AS text
    FROM objects
),
timed AS (
    SELECT *, CASE WHEN regexp_full_match(created_at, '{TIME_SHAPE}')
                   THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S.%f %Y') END AS event_time
    FROM parsed
),
decoded AS (
    SELECT topic_partition, topic_offset, author_id, created_at, text, event_time,
           CASE WHEN NOT is_object THEN 'bad_json'
                WHEN created_at IS NULL THEN 'no_created_at'
                WHEN event_time IS NULL THEN 'bad_created_at'
                ELSE 'ok' END AS status
    FROM timed
)
"""

DECODE_MESSAGES_SQL = DECODED + (
    "SELECT topic_partition, topic_offset, author_id, created_at, text, status FROM decoded"
)
BUCKET_BY_MINUTE_SQL = DECODED + (
    "SELECT topic_partition, topic_offset, CAST(event_time AS TIMESTAMP) AS event_time, "
    "strftime(event_time, '%d_%m_%Y_%H_%M') AS minute FROM decoded WHERE status = 'ok'"
)
ARCHIVE_MESSAGES_BY_MINUTE_SQL = DECODED + (
    "SELECT strftime(event_time, '%d_%m_%Y_%H_%M') AS minute, author_id, created_at, text "
    "FROM decoded WHERE status = 'ok'"
)
COMPACT_MESSAGE_ARCHIVE_SQL = DECODED + (
    "SELECT CAST(event_time AS DATE) AS day, row_number() OVER (PARTITION BY CAST(event_time AS DATE) "
    "ORDER BY event_time, author_id NULLS FIRST, created_at, text NULLS FIRST) AS place, "
    "strftime(event_time, '%d_%m_%Y_%H_%M') AS minute, author_id, created_at, text FROM decoded WHERE status = 'ok'"
)
ARCHIVE_REJECTS_SQL = DECODED + (
    "SELECT topic_partition, topic_offset, status FROM decoded WHERE status <> 'ok'"
)

PUBLISH_TWEETS_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY TRY_CAST(tweet_id AS DECIMAL(38,0)), tweet_id) AS k FROM tweets
)
SELECT tweet_id, CAST(json_object(
    'tweet_id', coalesce(tweet_id, ''), 'author_id', coalesce(author_id, ''), 'inbound', coalesce(inbound, ''),
    'created_at', strftime(TIMESTAMP '2024-01-01 00:00:00' + (k - 1) * INTERVAL 70 MILLISECOND, '%a %b %d %H:%M:%S.%f %Y'),
    'text', coalesce(text, ''), 'response_tweet_id', coalesce(response_tweet_id, ''),
    'in_response_to_tweet_id', coalesce(in_response_to_tweet_id, '')) AS VARCHAR) AS value
FROM ranked ORDER BY k
"""


# Every statement above by query name.
STATEMENTS = {name[: -len("_SQL")].lower(): sql for name, sql in dict(globals()).items() if name.endswith("_SQL")}
