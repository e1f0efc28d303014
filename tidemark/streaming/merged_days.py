"""Upkeep of the message archive: many small minute files become a few sorted files per day.

The streaming archive writes at least one file per minute and batch, and late
messages add more. A merge takes all files that no merge has taken yet and
joins their messages with those stored for the same days. Other days' files are
left alone.

The days are a versioned table, and a merge publishes its new version in one
step. Which files it took is written to a log before that, under the merge's
name. A log entry counts only once the version names its merge. So a reader
finds each message either in the days or in a minute file, never in both,
while a merge runs or after one was stopped. Merged minute files stay on disk,
out of use: ``merged_files`` names them for whoever cleans up.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import parse_message_time
from tidemark.operators.ranking import number_rows
from tidemark.sources.keyed import by_partition_value
from tidemark.sources.versions import VersionedTable
from tidemark.streaming.archive import ARCHIVE_COLUMNS, ArchivePaths, read_archive

DAY_COLUMNS = ["day", "place", "minute", *ARCHIVE_COLUMNS]


def day_of(file: str) -> dt.date:
    """The date of a minute file, ``minute=<dd_MM_yyyy_HH_mm>/<file>``."""
    day, month, year = file.removeprefix("minute=").split("_")[:3]
    return dt.date(int(year), int(month), int(day))


def with_day(messages: DataFrame) -> DataFrame:
    """Archived messages with their own time and its date."""
    return messages.withColumn("event_time", parse_message_time("created_at")).withColumn("day", F.to_date("event_time"))


def in_day_order(messages: DataFrame) -> DataFrame:
    """Add ``place``: each day's messages from 1 by time, author, written time and text.

    Rows are numbered over all days at once, so no task has to hold a whole day.
    """
    numbered = number_rows(messages, ["day", "event_time", *ARCHIVE_COLUMNS], "_number")
    first = numbered.groupBy("day").agg(F.min("_number").alias("_first"))
    return numbered.join(first, "day").withColumn("place", F.col("_number") - F.col("_first") + 1).drop("_number", "_first")


class MergedDays:
    """The merged days of the archive at ``paths``. One merge may run at a time."""

    def __init__(self, spark: SparkSession, paths: ArchivePaths):
        self.spark = spark
        self.paths = paths
        self._days = VersionedTable(spark, f"{paths.root}/days")
        self._log = VersionedTable(spark, f"{paths.root}/merges")

    def merged_files(self) -> DataFrame:
        """The log of finished merges: (merge, merged_at, file) for each minute file taken out of use."""
        return self._files_of(self._days.snapshot()[1])

    def _files_of(self, merges: list[str]) -> DataFrame:
        log, _ = self._log.snapshot()
        if log is None:
            return self.spark.createDataFrame([], "merge string, merged_at timestamp, file string")
        return log.where(F.col("merge").isin(merges))

    def _unmerged(self, merges: list[str]) -> list[str]:
        """The committed minute files that none of ``merges`` took."""
        committed = read_archive(self.spark, self.paths).inputFiles()
        files = [(unquote("/".join(path.rsplit("/", 2)[1:])),) for path in committed]
        if not merges:
            return sorted(file for (file,) in files)
        listed = self.spark.createDataFrame(files, "file string")
        return sorted(row["file"] for row in listed.join(self._files_of(merges), "file", "left_anti").collect())

    def merge(self) -> None:
        """Move the messages of all new minute files into their days."""
        days, merges = self._days.snapshot()
        files = self._unmerged(merges)
        if not files:
            return
        messages = with_day(read_archive(self.spark, self.paths, files))
        if days is not None:
            stored = days.where(F.col("day").isin(sorted({day_of(file) for file in files})))
            messages = messages.unionByName(stored.drop("place"))
        name = uuid.uuid4().hex
        taken = self.spark.createDataFrame([(file,) for file in files], "file string")
        self._log.write(taken.select(F.lit(name).alias("merge"), F.now().alias("merged_at"), "file"), keep="all")
        rows = by_partition_value(in_day_order(messages), "day", ["place"]).sortWithinPartitions("day", "place")
        self._days.write(rows, "day", keep="other", batch=name)

    def read(self) -> DataFrame:
        """Every archived message once, as (day, place, minute, author_id, created_at, text).

        ``place`` is null for messages that wait for the next merge.
        """
        days, merges = self._days.snapshot()
        files = self._unmerged(merges)
        if days is not None and not files:
            return days.select(*DAY_COLUMNS)
        waiting = with_day(read_archive(self.spark, self.paths, files)).withColumn("place", F.lit(None).cast("long"))
        waiting = waiting.select(*DAY_COLUMNS)
        return waiting if days is None else days.select(*DAY_COLUMNS).unionByName(waiting)
