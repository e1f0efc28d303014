"""Daily ad tables kept right by a stream of impression lines.

An event id counts once, by its valid line with the lowest line_no, and that
line may come after others were counted. So the stream keeps a ledger: a line
that starts to count adds an entry with ``change`` 1, a line that loses its
event id to an earlier one adds the same values with ``change`` -1. The daily
tables are sums over the ledger. A batch adds its own entries to the stored
sums of the dates they fall on, and neither old events nor other dates are
read again for that.

Every table is written under the batch's number and refuses a number it has
already taken. Rejects are written first, then the ledger, then the sums, which
read the batch's entries back from the ledger. A batch that is repeated after a
stop thus carries on where it ended.

Which lines counted before is looked up in the ledger by event id. That reads
the ledger's id column for each batch, because an impression may come at any
age; larger batches make this cheaper.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.codes import decode
from tidemark.functions.numeric import money
from tidemark.plans.ad_ingest import AdStore, classify_events
from tidemark.session import job_dir
from tidemark.sources.keyed import by_partition_value
from tidemark.sources.raw import RAW_SCHEMAS
from tidemark.sources.versions import VersionedTable

#: What a ledger entry knows of its line.
LINE_COLUMNS = ["event_id", "line_no", "date", "campaign_id", "user_id", "location_id", "ad_cost", "clicked"]
#: Key columns after the date, by daily table.
DAILY_KEYS = {
    "daily_advertiser_spend": ["advertiser_name"],
    "daily_region_spend": ["region", "advertiser_name"],
    "daily_user_clicks": ["user_id"],
}


class RollupStream:
    """The stream's tables under ``root``; campaigns and users come from ``tables``, loaded before."""

    def __init__(self, spark: SparkSession, tables: AdStore, root: str):
        self.spark = spark
        self.tables = tables
        self.root = root.rstrip("/")
        self._ledger = self._table("ledger")

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def run(self, lines: str, max_files_per_trigger: int | None = None) -> None:
        """Take in all files of impression lines that ``lines`` holds now, resuming from the checkpoint."""
        reader = self.spark.readStream.schema(RAW_SCHEMAS["ad_events"])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        writer = reader.parquet(lines).writeStream.foreachBatch(self.take_in)
        writer.option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination()

    def take_in(self, lines: DataFrame, batch: int) -> None:
        """Bring all tables up to date with one batch of raw lines."""
        name = str(batch)
        if name not in self._ledger.batches():
            self._enter(self._classified(lines), name)
        entries = self._ledger.read().where(F.col("batch") == name)
        dates = [row["date"] for row in entries.select("date").distinct().collect()]
        for table, changes in self._daily_changes(entries).items():
            self._add_up(table, changes, dates, name)

    def _classified(self, lines: DataFrame) -> DataFrame:
        """The batch's distinct lines with their fate within the batch, written once."""
        path = job_dir(self.spark, "stream-lines")
        fates = classify_events(lines, self.tables.read("campaign_names"), self.tables.read("users"))
        fates = fates.withColumn("date", F.to_date("ts")).withColumn("clicked", F.col("click_ts").isNotNull())
        fates.select(*LINE_COLUMNS, "reason").write.parquet(path)
        return self.spark.read.parquet(path)

    def _enter(self, lines: DataFrame, batch: str) -> None:
        """Write the batch's rejects, then its ledger entries."""
        first = lines.where("reason is null").select(*LINE_COLUMNS)
        line = F.struct(*LINE_COLUMNS)
        known = self._ledger.snapshot()[0]
        if known is None:
            settled = first.withColumn("before", F.lit(None).cast(first.select(line.alias("l")).schema["l"].dataType))
        else:
            # The line that counts is the earliest ever entered: it only ever gives way to an earlier one.
            counted = known.join(first.select("event_id"), "event_id", "left_semi").groupBy("event_id")
            settled = first.join(counted.agg(F.min_by(line, "line_no").alias("before")), "event_id", "left")
        earlier = F.col("line_no") < F.col("before.line_no")
        lost = settled.where(earlier).select("before.*")
        late = settled.where(F.col("line_no") > F.col("before.line_no"))
        duplicates = lost.select("line_no").unionByName(late.select("line_no")).withColumn("reason", F.lit("duplicate_key"))
        rejects = lines.where("reason is not null").select("line_no", "reason").unionByName(duplicates)
        self._table("rejects").write(rejects, keep="all", batch=batch)
        won = settled.where(F.col("before").isNull() | earlier).select(*LINE_COLUMNS)
        entries = won.withColumn("change", F.lit(1)).unionByName(lost.withColumn("change", F.lit(-1)))
        self._ledger.write(entries.withColumn("batch", F.lit(batch)), keep="all", batch=batch)

    def _daily_changes(self, entries: DataFrame) -> dict[str, DataFrame]:
        """What a batch adds to each daily table, by date and key."""
        advertisers = self.tables.read("campaigns").join(self.tables.read("advertisers"), "advertiser_id")
        change = F.col("change")
        per_campaign = entries.groupBy("date", "campaign_id", "location_id").agg(
            F.sum(change).alias("impressions"),
            F.sum(F.when(F.col("ad_cost").isNotNull(), change).otherwise(0)).alias("priced"),
            F.coalesce(F.sum(F.col("ad_cost") * change), F.lit(0)).cast("decimal(38,6)").alias("total"),
        )
        spend = per_campaign.join(advertisers.select("campaign_id", "advertiser_name"), "campaign_id")
        spend = spend.withColumn("region", decode("location", "location_id"))
        clicks = entries.where("clicked and user_id is not null").withColumn("user_id", F.col("user_id").cast("string"))
        return {
            "daily_advertiser_spend": spend.drop("campaign_id", "location_id", "region"),
            "daily_region_spend": spend.where("location_id is not null").drop("campaign_id", "location_id"),
            "daily_user_clicks": clicks.select("date", "user_id", change.cast("long").alias("clicks")),
        }

    def _add_up(self, table: str, changes: DataFrame, dates: list, batch: str) -> None:
        """Add changes to the stored sums of ``dates`` and replace these dates."""
        keys = ["date", *DAILY_KEYS[table]]
        sums = [column for column in changes.columns if column not in keys]
        target = self._table(table)
        stored, _ = target.snapshot()
        if stored is not None:
            changes = changes.unionByName(stored.where(F.col("date").isin(dates)).select(*changes.columns))
        types = {field.name: field.dataType for field in changes.schema}
        rows = changes.groupBy(*keys).agg(*(F.sum(column).cast(types[column]).alias(column) for column in sums))
        if table == "daily_user_clicks":
            rows = rows.where("clicks > 0")
        else:
            rows = rows.where("impressions > 0").withColumn("cost", money(F.when(F.col("priced") > 0, F.col("total"))))
        target.write(by_partition_value(rows, "date", DAILY_KEYS[table]), "date", keep="other", batch=batch, replace=dates)

    def read(self, table: str) -> DataFrame:
        """A daily table, by date."""
        return self._table(table).read()

    def rejects(self) -> DataFrame:
        """(line_no, reason) of every line that doesn't count."""
        return self._table("rejects").read().distinct()

    def daily_values(self) -> DataFrame:
        """All daily tables as (table, date, region, name, value); region is empty for tables without one."""
        parts = []
        for table, keys in DAILY_KEYS.items():
            region = F.col("region") if "region" in keys else F.lit("")
            value = F.col("clicks" if table == "daily_user_clicks" else "cost").cast("decimal(38,2)")
            named = [region.alias("region"), F.col(keys[-1]).alias("name"), value.alias("value")]
            parts.append(self.read(table).select(F.lit(table).alias("table"), "date", *named))
        return reduce(DataFrame.unionByName, parts)
