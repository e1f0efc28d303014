"""How many different users a campaign reached in the days before each date.

Different users can't be added up over days, and counting each window anew
would read every impression once per window. Instead each user's day with a
campaign adds only the windows that the user's earlier days didn't reach. These
windows follow each other, so a day becomes one count up and one count down,
and a running sum per campaign gives all windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ["impressions", "users", "clickers"]


def trailing_campaign_reach(events: DataFrame, days: int = 30) -> DataFrame:
    """(campaign_id, as_of, impressions, users, clickers) over the ``days`` dates before ``as_of``.

    Impressions without a campaign or a user are left out, and so are windows
    without any impression. A user with a click on an impression of the window
    is a clicker, whenever the click came.
    """
    known = events.where("campaign_id is not null and user_id is not null")
    daily = known.groupBy("campaign_id", "user_id", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("impressions"), F.max(F.col("click_ts").isNotNull()).alias("clicked")
    )
    own_days = Window.partitionBy("campaign_id", "user_id").orderBy("date")
    earlier = own_days.rowsBetween(Window.unboundedPreceding, -1)
    seen = daily.withColumn("_seen", F.lag("date").over(own_days)).withColumn(
        "_clicked", F.last(F.when(F.col("clicked"), F.col("date")), ignorenulls=True).over(earlier)
    )

    def step(date, impressions=0, users=0, clickers=0):
        counts = zip(COUNTS, (impressions, users, clickers))
        return F.struct(date.alias("as_of"), *((n if not isinstance(n, int) else F.lit(n)).cast("long").alias(c) for c, n in counts))

    date, clicked = F.col("date"), F.col("clicked").cast("long")
    steps = F.array(
        step(F.date_add(date, 1), impressions=F.col("impressions")),
        step(F.date_add(F.greatest(date, F.date_add("_seen", days)), 1), users=1),
        step(F.date_add(F.greatest(date, F.date_add("_clicked", days)), 1), clickers=clicked),
        step(F.date_add(date, days + 1), -F.col("impressions"), -1, -clicked),
    )
    changes = seen.select("campaign_id", F.inline(steps)).groupBy("campaign_id", "as_of").agg(*(F.sum(c).alias(c) for c in COUNTS))
    by_date = Window.partitionBy("campaign_id").orderBy("as_of")
    sums = changes.select(
        "campaign_id", "as_of", F.lead("as_of").over(by_date).alias("_next"), *(F.sum(c).over(by_date).alias(c) for c in COUNTS)
    )
    dates = F.explode(F.sequence("as_of", F.date_sub("_next", 1)))
    return sums.where("impressions > 0").select("campaign_id", dates.alias("as_of"), *COUNTS)
