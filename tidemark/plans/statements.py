"""Monthly statements per campaign, kept up to date as deliveries of events arrive."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.ad_ingest import Ads, AdStore
from tidemark.plans.ad_reports import advertised_campaigns
from tidemark.sources.versions import VersionedTable


def monthly_statement(ads: Ads, events: DataFrame) -> DataFrame:
    """(month, campaign_id, advertiser_name, campaign_name, impressions, clicks, cost, revenue) of ``events``.

    Amounts are exact sums; campaigns without an advertiser get no statement.
    """
    totals = events.groupBy(F.trunc("ts", "month").alias("month"), "campaign_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count("click_ts").alias("clicks"),
        F.sum("ad_cost").cast("decimal(38,6)").alias("cost"),
        F.sum("ad_revenue").cast("decimal(38,6)").alias("revenue"),
    )
    return totals.join(advertised_campaigns(ads), "campaign_id").select(
        "month", "campaign_id", "advertiser_name", "campaign_name", "impressions", "clicks", "cost", "revenue"
    )


class StatementStore:
    """The statements under one folder, by month."""

    def __init__(self, tables: AdStore, root: str):
        self.tables = tables
        self.table = VersionedTable(tables.spark, f"{root.rstrip('/')}/statements")

    def read(self) -> DataFrame:
        return self.table.read()

    def add_delivery(self, raw_events: DataFrame, delivery: int) -> None:
        """Store a delivery's events, then write anew the statements of the months they fall in.

        A month's statement reads that month's events only. The months come
        from the stored events, so a job that stopped after storing them can
        be run again; a delivery that went into the statements before changes
        nothing.
        """
        self.tables.load_events(raw_events, delivery)
        months = sorted({day.replace(day=1) for day in self.tables.dates_of(delivery)})
        ads = self.tables.ads()
        for month in months:
            last = month + dt.timedelta(calendar.monthrange(month.year, month.month)[1] - 1)
            statement = monthly_statement(ads, self.tables.events_between(month, last))
            self.table.write(statement, "month", keep="other", batch=f"{delivery}/{month}")
