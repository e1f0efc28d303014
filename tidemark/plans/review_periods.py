"""Review counts stored per day, month and year, and rankings over any period read from few of them.

A period is put together from its whole years, the whole months besides them
and the single days at its ends, 60 days at most, however long it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import top_n
from tidemark.session import stored
from tidemark.sources.keyed import read_table, replace_partitions

#: By table: the key and the counts.
COUNTS = {
    "products": ("product_id", ("reviews",)),
    "customers": ("customer_id", ("reviews", "hater_reviews", "backer_reviews")),
}
#: By ranking: the table and the count it goes by.
RANKINGS = {
    "top_products": ("products", "reviews"),
    "top_reviewers": ("customers", "reviews"),
    "top_haters": ("customers", "hater_reviews"),
    "top_backers": ("customers", "backer_reviews"),
}
#: Letters of a month and of a year in a day's name.
MONTH, YEAR = 7, 4


def period_pieces(start: dt.date, end: dt.date) -> list[str]:
    """The years, months and days that make up the days from ``start`` to ``end``: '2014', '2015-01', '2015-02-01'."""
    pieces = []
    day = start
    while day <= end:
        next_year, next_month = dt.date(day.year + 1, 1, 1), (day.replace(day=1) + dt.timedelta(32)).replace(day=1)
        if (day.month, day.day) == (1, 1) and next_year <= end + dt.timedelta(1):
            pieces.append(day.isoformat()[:YEAR])
            day = next_year
        elif day.day == 1 and next_month <= end + dt.timedelta(1):
            pieces.append(day.isoformat()[:MONTH])
            day = next_month
        else:
            pieces.append(day.isoformat())
            day += dt.timedelta(1)
    return pieces


class PeriodCounts:
    """The stored counts under one folder, partitioned by period."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, f"{self.root}/{table}")

    def replace_days(self, table: str, daily: DataFrame) -> None:
        """Store whole days' counts (review_date, key, counts), then add up their months and years anew.

        Months are added up from the stored days and years from the stored
        months; all other periods keep their files.
        """
        key, counts = COUNTS[table]
        path = f"{self.root}/{table}"
        rows = stored(daily.select(F.col("review_date").cast("string").alias("period"), key, *counts), "daily-counts")
        days = [row["period"] for row in rows.select("period").distinct().collect()]  # a calendar's worth at most
        replace_partitions(rows, path, "period", [key])
        for letters, below in ((MONTH, len("2014-01-01")), (YEAR, MONTH)):
            longer = F.substring("period", 1, letters)
            parts = self.read(table).where((F.length("period") == below) & longer.isin(*{day[:letters] for day in days}))
            sums = parts.groupBy(longer.alias("period"), key).agg(*(F.sum(count).alias(count) for count in counts))
            replace_partitions(sums, path, "period", [key])

    def top(self, ranking: str, start: dt.date, end: dt.date, n: int) -> DataFrame:
        """The ``n`` keys with the highest counts from ``start`` to ``end``, ties by key descending: (id, reviews)."""
        table, count = RANKINGS[ranking]
        key = COUNTS[table][0]
        rows = self.read(table).where(F.col("period").isin(*period_pieces(start, end)))
        totals = rows.groupBy(F.col(key).alias("id")).agg(F.sum(count).alias("reviews"))
        return top_n(totals, n, [F.desc("reviews"), F.desc("id")])

    def rank_periods(self, periods: Sequence[tuple[dt.date, dt.date]], n: int) -> DataFrame:
        """Every ranking over every period: (start_date, end_date, ranking, rank, id, reviews)."""
        order = Window.orderBy(F.desc("reviews"), F.desc("id"))  # over n rows
        found = [
            self.top(ranking, start, end, n).select(
                F.lit(start).alias("start_date"),
                F.lit(end).alias("end_date"),
                F.lit(ranking).alias("ranking"),
                F.row_number().over(order).alias("rank"),
                "id",
                "reviews",
            )
            for start, end in periods
            for ranking in RANKINGS
        ]
        rows = found[0]
        for more in found[1:]:
            rows = rows.unionByName(more)
        return rows
