"""Ad ingest: raw campaign, user and impression lines to keyed tables.

The raw files arrive as numbered lines (``line_no``); a line delivered twice
whole counts once. Loading follows relational key rules:

* a line is typed and its names are encoded with the fixed code lists;
* a child line whose non-null reference has no parent is rejected;
* of the remaining lines the first per primary key wins and later lines are
  rejected as ``duplicate_key``.

Every function here is a lazy DataFrame transformation. ``load_ads`` gives
the loaded tables without writing anything; ``AdStore`` writes them as keyed
Parquet tables with repeatable, insert-if-absent loads.

Scale notes. Campaigns and advertisers are small dimensions, but nothing is
broadcast by hint: Spark's adaptive planner broadcasts a side only after
measuring it below ``spark.sql.autoBroadcastJoinThreshold`` and falls back to
a sort-merge join (with skew splitting) otherwise. Hot keys (one campaign
holds a tenth of all impressions, one user 2%) only meet partial aggregations
or skew-split joins, never a single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.codes import encode
from tidemark.functions.text import parse_targeting as parse_targeting_text
from tidemark.operators.lines import distinct_lines, first_per_key, rejects
from tidemark.operators.ranking import number_rows
from tidemark.session import stored
from tidemark.sources.csv_files import read_numbered_lines
from tidemark.sources.keyed import by_partition_value, insert_if_absent, missing_keys, read_table, table_exists, upsert_by_key, write_table
from tidemark.sources.raw import read_raw
from tidemark.sources.versions import VersionedTable

# Impressions before this time form the first delivery of a two-step load.
RELOAD_CUTOFF = dt.datetime(2024, 2, 15)

# Genders kept as given; any other spelling becomes NULL.
GENDERS = ["Male", "Female", "Other"]

CAMPAIGN_COLUMNS = [
    "campaign_id",
    "advertiser_id",
    "campaign_name",
    "start_date",
    "end_date",
    "ad_slot_size",
    "budget",
    "remaining_budget",
]
USER_COLUMNS = ["user_id", "age", "gender", "location_id", "signup_date"]
EVENT_COLUMNS = [
    "event_id",
    "campaign_id",
    "user_id",
    "device_id",
    "location_id",
    "ts",
    "bid_amount",
    "ad_cost",
    "was_clicked",
    "click_ts",
    "ad_revenue",
]
#: Why a line can be rejected.
REASONS = ("duplicate_key", "no_time", "orphan_user", "bad_targeting")
TARGETING_COLUMNS = ["campaign_id", "min_age", "max_age", "interest_id", "location_id"]


# ---------------------------------------------------------------- users


def normalize_users(raw_users: DataFrame) -> DataFrame:
    """One typed row per distinct user line; repeated user ids stay."""
    return distinct_lines(raw_users).select(
        "line_no",
        "user_id",
        "age",
        F.when(F.col("gender").isin(*GENDERS), F.col("gender")).alias("gender"),
        encode("location", "location").alias("location_id"),
        "signup_date",
    )


def user_interests(raw_users: DataFrame) -> DataFrame:
    """(user_id, interest_id) for every coded interest on any line of a user.

    The comma list is exploded per line, each item trimmed and coded exactly;
    unknown or empty items give no row and repeats collapse. A user has at
    most eight rows, so the final distinct is a cheap, evenly spread shuffle.
    """
    items = raw_users.select(
        "user_id", F.explode(F.split(F.col("interests"), ",", -1)).alias("item")
    )
    return (
        items.select("user_id", encode("interest", F.trim("item")).alias("interest_id"))
        .where(F.col("interest_id").isNotNull())
        .distinct()
    )


def load_users(raw_users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keyed user table, interest bridge and rejected lines.

    The first line per user_id wins; later lines are rejected as
    ``duplicate_key``. The bridge covers every line of a user.
    """
    winners, losers = first_per_key(normalize_users(raw_users), ["user_id"])
    return winners.select(*USER_COLUMNS), user_interests(raw_users), rejects(losers, "duplicate_key")


# ---------------------------------------------------------------- campaigns


def advertiser_dimension(raw_campaigns: DataFrame) -> DataFrame:
    """Advertiser ids 1, 2, 3, ... by the first line each exact name appears on."""
    first_seen = (
        raw_campaigns.where(F.col("advertiser_name").isNotNull())
        .groupBy("advertiser_name")
        .agg(F.min("line_no").alias("first_line"))
    )
    return number_rows(first_seen, ["first_line"], "advertiser_id").select(
        "advertiser_id", "advertiser_name"
    )


def normalize_campaigns(raw_campaigns: DataFrame, advertisers: DataFrame | None = None) -> DataFrame:
    """One row per distinct campaign line with the advertiser name swapped for its id."""
    advertisers = advertisers if advertisers is not None else advertiser_dimension(raw_campaigns)
    lines = distinct_lines(raw_campaigns)
    return lines.join(advertisers, "advertiser_name", "left").select(
        "line_no",
        "campaign_id",
        "advertiser_id",
        "campaign_name",
        "start_date",
        "end_date",
        "ad_slot_size",
        "budget",
        "remaining_budget",
    )


def parse_targeting(raw_campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed targeting per distinct campaign line, and the lines that do not parse.

    Returns ``(parsed, rejected)``: ``parsed`` has (line_no, campaign_id,
    min_age, max_age, interest_id, location_id); ``rejected`` has (line_no,
    reason='bad_targeting').
    """
    parts = parse_targeting_text("targeting")
    lines = distinct_lines(raw_campaigns).select(
        "line_no",
        "campaign_id",
        parts["valid"].alias("_valid"),
        parts["min_age"].alias("min_age"),
        parts["max_age"].alias("max_age"),
        parts["interest_id"].alias("interest_id"),
        parts["location_id"].alias("location_id"),
    )
    parsed = lines.where("_valid").drop("_valid")
    bad = rejects(lines.where(~F.col("_valid")), "bad_targeting")
    return parsed, bad


def keep_stored_ids(advertisers: DataFrame, stored: DataFrame) -> DataFrame:
    """Give advertisers that are stored already their stored ids, and number new ones after the highest."""
    new = advertisers.join(stored, "advertiser_name", "left_anti")
    highest = stored.agg(F.coalesce(F.max("advertiser_id"), F.lit(0)).alias("_highest"))
    numbered = number_rows(new.withColumnRenamed("advertiser_id", "_place"), ["_place"], "_number")
    added = numbered.join(F.broadcast(highest)).select(
        (F.col("_highest") + F.col("_number")).alias("advertiser_id"), "advertiser_name"
    )
    known = stored.join(advertisers.select("advertiser_name"), "advertiser_name", "left_semi")
    return known.select("advertiser_id", "advertiser_name").unionByName(added)


def load_campaigns(
    raw_campaigns: DataFrame, stored_advertisers: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Keyed campaign table, advertiser table, targeting table and rejected lines.

    The first line per campaign_id wins. Targeting per campaign comes from its
    first line whose targeting parses, which need not be the winning line.
    Advertisers in ``stored_advertisers`` keep their ids.
    """
    advertisers = advertiser_dimension(raw_campaigns)
    if stored_advertisers is not None:
        advertisers = keep_stored_ids(advertisers, stored_advertisers)
    winners, losers = first_per_key(normalize_campaigns(raw_campaigns, advertisers), ["campaign_id"])
    parsed, bad = parse_targeting(raw_campaigns)
    targeting, _ = first_per_key(parsed, ["campaign_id"])
    rejected = rejects(losers, "duplicate_key").unionByName(bad)
    return winners.select(*CAMPAIGN_COLUMNS), advertisers, targeting.select(*TARGETING_COLUMNS), rejected


# ---------------------------------------------------------------- events


def campaign_by_name(raw_campaigns: DataFrame, order: Column | str = "line_no") -> DataFrame:
    """(campaign_name, campaign_id, named_at) from the last campaign line carrying each exact name.

    ``named_at`` is that line's place in ``order``.
    """
    return (
        raw_campaigns.where(F.col("campaign_name").isNotNull() & (F.col("campaign_name") != ""))
        .groupBy("campaign_name")
        .agg(F.max_by("campaign_id", order).alias("campaign_id"), F.max(order).alias("named_at"))
    )


def _encode_events(raw_events: DataFrame, names: DataFrame) -> DataFrame:
    """Raw impressions with the campaign resolved by name and device/location coded.

    The name lookup is one row per distinct campaign name; joining it to the
    impressions is a left join, so unknown names keep their line with a NULL
    campaign_id.
    """
    return raw_events.join(names.select("campaign_name", "campaign_id"), "campaign_name", "left").select(
        "line_no",
        "event_id",
        "campaign_id",
        "user_id",
        encode("device", "device").alias("device_id"),
        encode("location", "location").alias("location_id"),
        "ts",
        "bid_amount",
        "ad_cost",
        "was_clicked",
        "click_ts",
        "ad_revenue",
    )


def normalize_events(raw_events: DataFrame, raw_campaigns: DataFrame) -> DataFrame:
    """One row per distinct impression line, typed and coded; no line is dropped."""
    return distinct_lines(_encode_events(raw_events, campaign_by_name(raw_campaigns)))


def _with_user_check(events: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Add ``_orphan``: true when user_id is non-null and not a known user.

    One left join against the distinct known ids marks both sides at once
    instead of a semi join plus an anti join.
    """
    known = user_ids.select("user_id").distinct().withColumn("_known", F.lit(True))
    joined = events.join(known, "user_id", "left")
    return joined.withColumn(
        "_orphan", F.col("user_id").isNotNull() & F.col("_known").isNull()
    ).drop("_known")


def enforce_references(raw_events: DataFrame, raw_users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct impression lines into orphans and kept lines.

    Returns ``(orphans, kept)``. An orphan has a non-null user_id that no user
    line carries; a NULL user_id is never an orphan. ``orphans`` has
    (line_no, event_id, user_id); ``kept`` the other lines, all columns.
    """
    checked = _with_user_check(distinct_lines(raw_events), raw_users)
    orphans = checked.where("_orphan").select("line_no", "event_id", "user_id")
    kept = checked.where(~F.col("_orphan")).drop("_orphan")
    return orphans, kept


def _classify_events(events: DataFrame, user_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines and (line_no, reason) rejects for untimed and orphan lines."""
    checked = _with_user_check(events, user_ids)
    reason = F.when(F.col("ts").isNull(), F.lit("no_time")).when(F.col("_orphan"), F.lit("orphan_user"))
    checked = checked.withColumn("_reason", reason).drop("_orphan")
    valid = checked.where(F.col("_reason").isNull()).drop("_reason")
    bad = checked.where(F.col("_reason").isNotNull()).select("line_no", F.col("_reason").alias("reason"))
    return valid, bad.dropDuplicates(["line_no"])


def dedupe_first(raw_events: DataFrame, raw_users: DataFrame) -> DataFrame:
    """(event_id, line_no) of the first valid line per event id."""
    valid, _ = _classify_events(raw_events.select("line_no", "event_id", "user_id", "ts"), raw_users)
    return valid.groupBy("event_id").agg(F.min("line_no").alias("line_no"))


def classify_events(
    raw_events: DataFrame, names: DataFrame, user_ids: DataFrame, orphan_ids: DataFrame | None = None
) -> DataFrame:
    """Every distinct impression line, coded, with ``reason`` telling its fate.

    ``reason`` is NULL for the line that wins its event_id: the first line,
    by line_no, with an impression time and a known (or NULL) user.
    Otherwise it is ``no_time`` (NULL ts), ``orphan_user`` (user_id with no
    loaded user) or ``duplicate_key`` (a later valid line of an event_id).
    Whole-line copies share line_no and appear once.

    One window, partitioned by event_id and validity and ordered by line_no,
    finds winners, later lines and copies together: a copy is a row whose
    line_no equals the previous row's. So the raw lines are shuffled once,
    and a store can write accepted rows and rejects from one materialised
    result instead of computing the pipeline twice. ``orphan_ids`` are the
    user ids without a loaded user, where they have been found beforehand.
    """
    encoded = _encode_events(raw_events, names)
    if orphan_ids is None:
        checked = _with_user_check(encoded, user_ids)
    else:
        marked = encoded.join(orphan_ids.select("user_id", F.lit(True).alias("_orphan")), "user_id", "left")
        checked = marked.withColumn("_orphan", F.coalesce("_orphan", F.lit(False)))
    invalid = F.when(F.col("ts").isNull(), F.lit("no_time")).when(F.col("_orphan"), F.lit("orphan_user"))
    checked = checked.withColumn("_invalid", invalid).withColumn("_valid", F.col("_invalid").isNull())
    w = Window.partitionBy("event_id", "_valid").orderBy("line_no")
    ranked = checked.withColumn("_prev", F.lag("line_no").over(w)).withColumn("_first", F.min("line_no").over(w))
    reason = F.coalesce(
        F.col("_invalid"), F.when(F.col("line_no") > F.col("_first"), F.lit("duplicate_key"))
    )
    first_copy = F.col("_prev").isNull() | (F.col("_prev") != F.col("line_no"))
    return ranked.where(first_copy).select(*EVENT_COLUMNS, "line_no", reason.alias("reason"))


def load_events(
    raw_events: DataFrame, raw_campaigns: DataFrame, user_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keyed event table and rejected lines as (line_no, reason).

    ``user_ids`` holds the loaded user ids. See ``classify_events`` for the
    rules.
    """
    classified = classify_events(raw_events, campaign_by_name(raw_campaigns), user_ids)
    events = classified.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    bad = classified.where(F.col("reason").isNotNull()).select("line_no", "reason")
    return events, bad


# ---------------------------------------------------------------- names without a code


def unknown_names(raw_users: DataFrame, raw_campaigns: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Names in the raw lines that have no code: (source, dimension, name, lines).

    Loading turns such names into NULL, so this tells a data team what a
    delivery would lose. ``lines`` counts distinct lines. Listed interests and
    targeting parts are trimmed, other names taken as they stand; null and
    empty names are none.
    """
    parts = F.transform(F.split("targeting", ","), lambda part: F.trim(part))
    listed = F.explode(F.transform(F.split("interests", ","), lambda item: F.trim(item)))
    valid = parse_targeting_text("targeting")["valid"]
    named = [
        ("ad_users", "location", raw_users, F.col("location")),
        ("ad_users", "interest", raw_users, listed),
        ("ad_events", "location", raw_events, F.col("location")),
        ("ad_events", "device", raw_events, F.col("device")),
        ("ad_campaigns", "interest", raw_campaigns.where(valid), F.get(parts, F.lit(1))),
        ("ad_campaigns", "location", raw_campaigns.where(valid), F.get(parts, F.lit(2))),
    ]
    found = None
    for source, dimension, lines, name in named:
        names = lines.select("line_no", name.alias("name")).where(
            (F.col("name") != "") & encode(dimension, "name").isNull()
        )
        counted = names.groupBy("name").agg(F.count_distinct("line_no").alias("lines"))
        rows = counted.select(F.lit(source).alias("source"), F.lit(dimension).alias("dimension"), "name", "lines")
        found = rows if found is None else found.unionByName(rows)
    return found


# ---------------------------------------------------------------- loaded tables


@dataclass
class Ads:
    """The loaded ad tables."""

    campaigns: DataFrame
    advertisers: DataFrame
    targeting: DataFrame
    users: DataFrame
    user_interests: DataFrame
    events: DataFrame


@dataclass
class RawAds:
    campaigns: DataFrame
    users: DataFrame
    events: DataFrame


def read_raw_ads(spark: SparkSession, data_dir: str) -> RawAds:
    return RawAds(
        read_raw(spark, data_dir, "ad_campaigns"),
        read_raw(spark, data_dir, "ad_users"),
        read_raw(spark, data_dir, "ad_events"),
    )


def load_ads(raw: RawAds) -> Ads:
    """The loaded tables as lazy DataFrames, without writing anything."""
    campaigns, advertisers, targeting, _ = load_campaigns(raw.campaigns)
    users, interests, _ = load_users(raw.users)
    events, _ = load_events(raw.events, raw.campaigns, users)
    return Ads(campaigns, advertisers, targeting, users, interests, events)


def lines_of_matching_events(raw_events: DataFrame, condition: Column) -> DataFrame:
    """All lines of the events that have a line meeting ``condition``.

    Which line of an event wins depends on its other lines, so a filter on
    loaded events can't drop single lines before the winners are known. It can
    drop events no line of which meets it.
    """
    ids = raw_events.where(condition).select("event_id").distinct()
    return raw_events.join(ids, "event_id", "left_semi")


def loaded_ads(spark: SparkSession, data_dir: str, events: Column | None = None) -> Ads:
    """Read the raw ad tables in ``data_dir`` and load them lazily.

    With a condition ``events`` on the raw columns, impressions that can't
    meet it may be missing; those that do are all there.
    """
    raw = read_raw_ads(spark, data_dir)
    if events is not None:
        raw.events = lines_of_matching_events(raw.events, events)
    return load_ads(raw)


def read_ad_files(spark: SparkSession, folder: str) -> RawAds:
    """The three CSV deliveries in ``folder``, each a folder named as its raw table."""
    return RawAds(*(read_numbered_lines(spark, f"{folder}/{name}", name) for name in ("ad_campaigns", "ad_users", "ad_events")))


def settle_keys(lines: DataFrame, key: str, known: DataFrame | None, delivery: int) -> DataFrame:
    """Settle which lines of a delivery a keyed table takes in; ``_new`` marks those to store.

    ``lines`` are distinct, with a ``reason`` where they are rejected or come
    after another valid line of their key. ``known`` holds the stored keys with
    the delivery and line_no they come from: all other lines of such a key are
    a ``duplicate_key``, and its own line is none.
    """
    if known is None:
        return lines.withColumn("_new", F.col("reason").isNull())
    origin = F.struct("delivery", "line_no").alias("_origin")
    settled = lines.join(known.select(key, origin), key, "left")
    same = (F.col("_origin.delivery") == delivery) & (F.col("_origin.line_no") == F.col("line_no"))
    taken = F.col("_origin").isNotNull() & F.coalesce(F.col("reason") == "duplicate_key", F.lit(True))
    return (
        settled.withColumn("_new", F.col("_origin").isNull() & F.col("reason").isNull())
        .withColumn("reason", F.when(taken, F.when(~same, F.lit("duplicate_key"))).otherwise(F.col("reason")))
        .drop("_origin")
    )


def mark_later_lines(lines: DataFrame, key: str) -> DataFrame:
    """Add ``reason``: ``duplicate_key`` for all lines of a key but the first."""
    first = F.min("line_no").over(Window.partitionBy(key))
    return lines.withColumn("reason", F.when(F.col("line_no") > first, F.lit("duplicate_key")))


class AdStore:
    """Keyed Parquet tables of loaded ad data under one folder.

    Files come in deliveries, each with lines numbered from 1. A key belongs
    to the first line that brings it, and every stored row remembers that line,
    so loading a delivery again changes nothing, whether the first attempt was
    finished or not. Every other line leaves a reject, and ``loads`` tells for
    each delivery what became of its lines. Parents load before children.

    Events are stored by the date of ``ts``.
    """

    TABLES = {
        "campaigns": CAMPAIGN_COLUMNS,
        "advertisers": ["advertiser_id", "advertiser_name"],
        "targeting": TARGETING_COLUMNS,
        "users": USER_COLUMNS,
        "user_interests": ["user_id", "interest_id"],
        "events": EVENT_COLUMNS,
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def stored_lines(self, table: str) -> DataFrame:
        """A table with the delivery and line of each row."""
        return read_table(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        rows = self.stored_lines(table)
        return rows.select(*self.TABLES[table]) if table in self.TABLES else rows

    def events_on(self, dates: Sequence[dt.date]) -> DataFrame:
        """The events of some dates; only these dates' files are read."""
        return self.stored_lines("events").where(F.col("date").isin(*dates)).select(*EVENT_COLUMNS)

    def events_between(self, first: dt.date, last: dt.date) -> DataFrame:
        """The events from ``first`` to ``last``, both included; only these dates' files are read."""
        return self.stored_lines("events").where(F.col("date").between(first, last)).select(*EVENT_COLUMNS)

    def dates_of(self, delivery: int) -> list[dt.date]:
        """The dates on which a delivery's events fall, a calendar's worth at most."""
        events = self.stored_lines("events").where(F.col("delivery") == delivery)
        return [row["date"] for row in events.select("date").distinct().collect()]

    def _known(self, table: str) -> DataFrame | None:
        return self.stored_lines(table) if table_exists(self.spark, self.path(table)) else None

    def _take_in(self, table: str, key: str, lines: DataFrame, source: str, delivery: int, bad: DataFrame | None = None) -> None:
        """Store the lines that win their key, then log what became of all lines."""
        settled = stored(settle_keys(lines, key, self._known(table), delivery), f"{source}-lines")
        columns = [*self.TABLES[table], F.lit(delivery).alias("delivery"), "line_no"]
        new = settled.where("_new").select(*columns)
        if table == "events":
            new = new.withColumn("date", F.to_date("ts"))
            rows, by = by_partition_value(new, "date", ["event_id"]), "date"
        else:
            rows, by = new, None
        VersionedTable(self.spark, self.path(table)).write(rows, by, keep="all")
        fates = settled.select("line_no", "reason", F.lit(1).alias("line"))
        self._log(source, delivery, fates if bad is None else fates.unionByName(bad, allowMissingColumns=True))

    def _log(self, source: str, delivery: int, fates: DataFrame) -> None:
        """Keep rejected lines and the delivery's counts; ``line`` is null for faults besides a line's fate."""
        origin = [F.lit(source).alias("source"), F.lit(delivery).alias("delivery")]
        rejected = fates.where("reason is not null").select(*origin, "line_no", "reason")
        insert_if_absent(self.spark, rejected, self.path("rejects"), rejected.columns)
        entry = fates.agg(
            F.count("line").alias("lines"),
            F.count_if(F.col("reason").isNull()).alias("stored"),
            *(F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS),
        )
        entry = entry.where("lines > 0").select(*origin, *entry.columns)
        upsert_by_key(self.spark, entry, self.path("loads"), ["source", "delivery"])

    def load_campaigns(self, raw_campaigns: DataFrame, delivery: int = 1) -> None:
        known = self._known("advertisers")
        advertisers = advertiser_dimension(raw_campaigns)
        if known is not None:
            advertisers = keep_stored_ids(advertisers, known)
        insert_if_absent(self.spark, advertisers, self.path("advertisers"), ["advertiser_id"])
        parsed, bad = parse_targeting(raw_campaigns)
        targeting, _ = first_per_key(parsed, ["campaign_id"])
        insert_if_absent(self.spark, targeting.select(*TARGETING_COLUMNS), self.path("targeting"), ["campaign_id"])
        self._name_campaigns(raw_campaigns, delivery)
        lines = normalize_campaigns(raw_campaigns, self.read("advertisers"))
        self._take_in("campaigns", "campaign_id", mark_later_lines(lines, "campaign_id"), "ad_campaigns", delivery, bad)

    def _name_campaigns(self, raw_campaigns: DataFrame, delivery: int) -> None:
        """Keep each name's campaign: that of the last line with the name, over all deliveries."""
        names = campaign_by_name(raw_campaigns, F.struct(F.lit(delivery).alias("delivery"), "line_no"))
        if (known := self._known("campaign_names")) is not None:
            names = names.unionByName(known).groupBy("campaign_name").agg(
                F.max_by("campaign_id", "named_at").alias("campaign_id"), F.max("named_at").alias("named_at")
            )
        write_table(names, self.path("campaign_names"))

    def load_users(self, raw_users: DataFrame, delivery: int = 1) -> None:
        interests = user_interests(raw_users)
        insert_if_absent(self.spark, interests, self.path("user_interests"), ["user_id", "interest_id"])
        self._take_in("users", "user_id", mark_later_lines(normalize_users(raw_users), "user_id"), "ad_users", delivery)

    def load_events(self, raw_events: DataFrame, delivery: int = 1) -> None:
        """Store the winning lines of event ids that are not stored yet."""
        if self._known("users") is None:
            raise RuntimeError("load users before events")
        users = self.read("users")
        lines = classify_events(raw_events, self.read("campaign_names"), users, missing_keys(raw_events, "user_id", users))
        self._take_in("events", "event_id", lines, "ad_events", delivery)

    def load_all(self, raw: RawAds, delivery: int = 1) -> None:
        self.load_campaigns(raw.campaigns, delivery)
        self.load_users(raw.users, delivery)
        self.load_events(raw.events, delivery)

    def ads(self) -> Ads:
        return Ads(*(self.read(t) for t in self.TABLES))

    def rejects(self) -> DataFrame:
        return self.read("rejects")

    def loads(self) -> DataFrame:
        """(source, delivery, lines, stored, duplicate_key, no_time, orphan_user, bad_targeting) per delivery."""
        return self.read("loads")


def load_ad_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the CSV deliveries in ``folder`` into an ``AdStore`` at ``root``.

    Returns (table, key, line_no): the line that each stored campaign, user
    and event comes from.
    """
    store = AdStore(spark, root)
    store.load_all(read_ad_files(spark, folder))

    def rows(table: str, key: str) -> DataFrame:
        return store.stored_lines(table).select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key"), "line_no")

    return rows("campaigns", "campaign_id").unionByName(rows("users", "user_id")).unionByName(rows("events", "event_id"))
