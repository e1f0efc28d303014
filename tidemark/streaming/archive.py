"""Streaming consumer: archive decoded messages in one CSV folder per minute.

Two stateless streaming queries read the same topic from the earliest
offset:

* the archive query appends each 'ok' message (author_id, created_at, text)
  to ``<archive>/minute=<dd_MM_yyyy_HH_mm>/``, CSV parts each with the header
  ``author_id,created_at,text``;
* the rejects query appends every other record with its position and
  status to ``<rejects>`` as Parquet, so a bad record never stops the stream.

Both use Spark's file sink, which commits each micro-batch in its own
``_spark_metadata`` log together with the source offsets in the checkpoint:
stopping at any point and restarting from the same checkpoint gives every
record exactly once. Readers go through that log (``read_archive``), so
files of an unfinished batch are never seen.

No watermark: nothing is aggregated, so late messages are written to their
own, earlier minute whenever they arrive. Each micro-batch is range-partitioned
by minute and topic position before writing, so a minute usually gets one file
per batch instead of one per task, and a minute holding a large share of a
batch is split over several tasks rather than written by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.messages import TOPIC_SCHEMA, bucket_decoded, decode_messages
from tidemark.sources.csv_files import EMPTY, READ_OPTIONS, WRITE_OPTIONS
from tidemark.sources.keyed import by_partition_value

ARCHIVE_COLUMNS = ["author_id", "created_at", "text"]
ARCHIVE_SCHEMA = "author_id string, created_at string, text string, minute string"


@dataclass
class ArchivePaths:
    """Where the consumer writes: archive, rejects and their checkpoints."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/_checkpoints"


def subscribe(spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tail a topic (a folder or a file glob of record files) from its earliest record."""
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(topic)


def start_archive(
    spark: SparkSession,
    topic: str,
    paths: ArchivePaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the archive and rejects queries; returns both handles."""
    decoded = decode_messages(subscribe(spark, topic, max_files_per_trigger))
    ok = by_partition_value(
        bucket_decoded(decoded).select(*ARCHIVE_COLUMNS, "minute", "topic_partition", "topic_offset"),
        "minute",
        ["topic_partition", "topic_offset"],
    ).select(*ARCHIVE_COLUMNS, "minute")
    bad = decoded.where(F.col("status") != "ok").select("topic_partition", "topic_offset", "status")

    def trigger(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")

    archive = trigger(
        ok.writeStream.format("csv")
        .options(**WRITE_OPTIONS)
        .partitionBy("minute")
        .option("checkpointLocation", f"{paths.checkpoints}/archive")
        .outputMode("append")
    ).start(paths.archive)
    rejects = trigger(
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{paths.checkpoints}/rejects")
        .outputMode("append")
    ).start(paths.rejects)
    return [archive, rejects]


def run_archive(spark: SparkSession, topic: str, root: str, max_files_per_trigger: int | None = None) -> ArchivePaths:
    """Process everything the topic holds now, then stop; rerunning resumes from the checkpoints."""
    paths = ArchivePaths(root.rstrip("/"))
    for q in start_archive(spark, topic, paths, available_now=True, max_files_per_trigger=max_files_per_trigger):
        q.awaitTermination()
    return paths


def read_archive(spark: SparkSession, paths: ArchivePaths, files: Sequence[str] = ()) -> DataFrame:
    """The committed archive rows as (minute, author_id, created_at, text).

    With ``files``, given as ``minute=<label>/<file>``, only these are read.
    """
    # Quoted empty values are empty texts, bare ones NULL; only a marker tells them apart when reading.
    reader = spark.read.options(**READ_OPTIONS).option("emptyValue", EMPTY).schema(ARCHIVE_SCHEMA)
    chosen = [f"{paths.archive}/{file}" for file in files]
    rows = reader.option("basePath", paths.archive).csv(chosen) if chosen else reader.csv(paths.archive)
    return rows.select("minute", *(F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)).alias(c) for c in ARCHIVE_COLUMNS))


def read_rejects(spark: SparkSession, paths: ArchivePaths) -> DataFrame:
    return spark.read.parquet(paths.rejects)
