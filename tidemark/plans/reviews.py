"""Product-review analytics: cleaning, keyed review tables, daily counts and
period leaderboards.

Cleaning comes in two strengths over verified reviews (``verified_purchase``
exactly '1'):

* strict  - review_id, product_id, star_rating and review_date must be present
  and parse; the keyed tables and the leaderboards read this;
* lenient - the same fields must be present as text, but a rating or date
  that does not parse becomes NULL; the per-product and per-customer
  summaries read this.

A rating is the integer part of an optionally signed decimal ('4.0' and ' 4'
give 4); a date is a real calendar date written yyyy-MM-dd. Both parsers are
NULL-safe under ANSI mode.

Scale notes. The keyed tables collapse repeated reviews with a ``max`` over a
struct of the remaining columns, a partially aggregated group-by, so a
review repeated many times costs one row per task in the shuffle. The hot
product (about 8% of reviews) only meets partial aggregations. Leaderboards
sum daily counts over a closed date range (partition pruning on a stored
``review_date=`` table) and finish in a TakeOrderedAndProject.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import ratio_half_up
from tidemark.functions.text import is_missing, parse_iso_date, parse_rating
from tidemark.operators.ranking import check_n, top_n
from tidemark.sources.keyed import read_table, table_exists, upsert_by_key, write_table

CLEAN_COLUMNS = [
    "review_id",
    "product_id",
    "customer_id",
    "star_rating",
    "review_headline",
    "review_body",
    "review_date",
    "year",
    "month",
]

# Ratings at or below this are low ("hater") reviews; above HIGH_RATING high ("backer") ones.
LOW_RATING = 2
HIGH_RATING = 3

# Default parameters of the lookups and leaderboards.
LOOKUP_PRODUCT = "00FG0EJ69Q"
LOOKUP_GRADE = 5
LOOKUP_CUSTOMER = "20000000"
LOOKUP_YEAR = "2015"
LOOKUP_MONTH = "6"
PERIOD_START = dt.date(2015, 1, 1)
PERIOD_END = dt.date(2015, 6, 30)
PERIOD_N = 10

KEYED_TABLES = ("reviews_by_product", "reviews_by_customer", "daily_product_reviews", "daily_customer_reviews")
DOCUMENT_COLLECTIONS = ("product_ratings", "customer_review_counts", "monthly_product_reviews")


# ---------------------------------------------------------------- cleaning


def clean_reviews(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Verified reviews, typed, with year and month of the review date.

    Repeated rows stay; one output row per input row.
    """
    required = ["review_id", "product_id", "star_rating", "review_date"]
    present = F.lit(True)
    for c in required:
        present = present & ~is_missing(c)
    typed = raw.where((F.col("verified_purchase") == "1") & present).select(
        "review_id",
        "product_id",
        "customer_id",
        parse_rating("star_rating").alias("star_rating"),
        "review_headline",
        "review_body",
        parse_iso_date("review_date").alias("review_date"),
    )
    if strict:
        typed = typed.where(F.col("star_rating").isNotNull() & F.col("review_date").isNotNull())
    return typed.select(
        *CLEAN_COLUMNS[:-2], F.year("review_date").alias("year"), F.month("review_date").alias("month")
    )


def clean_reviews_strict(raw: DataFrame) -> DataFrame:
    return clean_reviews(raw, strict=True)


def clean_reviews_lenient(raw: DataFrame) -> DataFrame:
    return clean_reviews(raw, strict=False)


# ---------------------------------------------------------------- keyed tables


def reviews_by_product(clean: DataFrame) -> DataFrame:
    """One row per (product_id, star_rating, review_id); the greatest (headline, body) wins."""
    best = F.max(F.struct("review_headline", "review_body")).alias("_best")
    return (
        clean.groupBy("product_id", "star_rating", "review_id")
        .agg(best)
        .select("product_id", "star_rating", "review_id", "_best.review_headline", "_best.review_body")
    )


def reviews_by_customer(clean: DataFrame) -> DataFrame:
    """One row per (customer_id, review_date, review_id) of known customers.

    The greatest (product_id, star_rating, headline, body) wins a collision.
    """
    best = F.max(F.struct("product_id", "star_rating", "review_headline", "review_body")).alias("_best")
    return (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "review_date", "review_id")
        .agg(best)
        .select(
            "customer_id",
            "review_date",
            "review_id",
            "_best.product_id",
            "_best.star_rating",
            "_best.review_headline",
            "_best.review_body",
        )
    )


def daily_product_reviews(clean: DataFrame) -> DataFrame:
    """Reviews per (review_date, product_id); repeated rows count each time."""
    return clean.groupBy("review_date", "product_id").agg(F.count(F.lit(1)).alias("reviews"))


def daily_customer_reviews(clean: DataFrame) -> DataFrame:
    """All, low-rated and high-rated reviews per (review_date, customer_id)."""
    rating = F.col("star_rating")
    return (
        clean.where(F.col("customer_id").isNotNull())
        .groupBy("review_date", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(F.when(rating <= LOW_RATING, 1)).alias("hater_reviews"),
            F.count(F.when(rating > HIGH_RATING, 1)).alias("backer_reviews"),
        )
    )


# ---------------------------------------------------------------- lookups


def product_reviews(by_product: DataFrame, product_id: str = LOOKUP_PRODUCT, grade: int | None = LOOKUP_GRADE) -> DataFrame:
    """A product's keyed reviews, optionally of one rating, by rating then review id."""
    rows = by_product.where(F.col("product_id") == product_id)
    if grade is not None:
        rows = rows.where(F.col("star_rating") == grade)
    return rows.orderBy("star_rating", "review_id")


def customer_reviews(by_customer: DataFrame, customer_id: str = LOOKUP_CUSTOMER) -> DataFrame:
    """A customer's keyed reviews by date then review id."""
    return by_customer.where(F.col("customer_id") == customer_id).orderBy("review_date", "review_id")


# ---------------------------------------------------------------- period leaderboards


def _in_period(start: dt.date, end: dt.date):
    return (F.col("review_date") >= F.lit(start)) & (F.col("review_date") <= F.lit(end))


def _period_top(daily: DataFrame, key: str, measure: str, start: dt.date, end: dt.date, n: int) -> DataFrame:
    check_n(n)
    totals = daily.where(_in_period(start, end)).groupBy(key).agg(F.sum(measure).alias("reviews"))
    return top_n(totals, n, [F.desc("reviews"), F.desc(key)])


def top_products(daily_products: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END, n: int = PERIOD_N) -> DataFrame:
    """The ``n`` products with the most reviews in [start, end], ties by product_id descending."""
    return _period_top(daily_products, "product_id", "reviews", start, end, n)


def top_reviewers(daily_customers: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END, n: int = PERIOD_N) -> DataFrame:
    """The ``n`` customers with the most reviews in [start, end]."""
    return _period_top(daily_customers, "customer_id", "reviews", start, end, n)


def top_haters(daily_customers: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END, n: int = PERIOD_N) -> DataFrame:
    """The ``n`` customers with the most low-rated reviews in [start, end]; zero totals compete."""
    return _period_top(daily_customers, "customer_id", "hater_reviews", start, end, n)


def top_backers(daily_customers: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END, n: int = PERIOD_N) -> DataFrame:
    """The ``n`` customers with the most high-rated reviews in [start, end]; zero totals compete."""
    return _period_top(daily_customers, "customer_id", "backer_reviews", start, end, n)


# ---------------------------------------------------------------- summaries (lenient)


def product_ratings(lenient: DataFrame) -> DataFrame:
    """Reviews and mean rating (half up to 1 place, NULL without ratings) per product."""
    return (
        lenient.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("star_rating").alias("_sum"),
            F.count("star_rating").alias("_rated"),
        )
        .select("product_id", "reviews", ratio_half_up("_sum", "_rated", 1).cast("double").alias("average_rating"))
    )


def customer_review_counts(lenient: DataFrame) -> DataFrame:
    """Reviews per exact customer_id text; the NULL customer is its own row with 0."""
    return lenient.groupBy("customer_id").agg(F.count("customer_id").alias("reviews"))


def monthly_product_reviews(lenient: DataFrame) -> DataFrame:
    """Reviews per (product_id, year, month); unparsed dates group under NULL year and month."""
    return lenient.groupBy("product_id", "year", "month").agg(F.count(F.lit(1)).alias("reviews"))


def product_rating_lookup(ratings: DataFrame, product_id: str = LOOKUP_PRODUCT) -> DataFrame:
    return ratings.where(F.col("product_id") == product_id)


def customer_count_lookup(counts: DataFrame, customer_id: str = LOOKUP_CUSTOMER) -> DataFrame:
    return counts.where(F.col("customer_id") == customer_id)


def product_month_lookup(
    monthly: DataFrame, product_id: str = LOOKUP_PRODUCT, year: str = LOOKUP_YEAR, month: str = LOOKUP_MONTH
) -> DataFrame:
    """One product's count in one month; year and month arrive as text and compare as numbers."""
    return monthly.where(
        (F.col("product_id") == product_id)
        & (F.col("year") == F.lit(year).try_cast("int"))
        & (F.col("month") == F.lit(month).try_cast("int"))
    )


# ---------------------------------------------------------------- stores


def _counts(spark: SparkSession, root: str, names, label: str) -> DataFrame:
    parts = [
        read_table(spark, f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        for name in names
        if table_exists(spark, f"{root}/{name}")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def review_keyed_load(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Clean strictly once, then write the four keyed tables; returns (table, rows).

    The cleaned rows are written once to ``root/_clean`` and read back by all
    four writes, which cuts the lineage and avoids cleaning four times.
    Daily tables are partitioned by review_date. Every write merges by key,
    so a rerun over the same input leaves every table unchanged.
    """
    root = root.rstrip("/")
    clean_path = f"{root}/_clean"
    write_table(clean_reviews_strict(raw), clean_path)
    clean = read_table(spark, clean_path)
    upsert_by_key(
        spark, reviews_by_product(clean), f"{root}/reviews_by_product",
        ["product_id", "star_rating", "review_id"], cluster_by=["product_id"], sort_by=["product_id", "star_rating", "review_id"],
    )
    upsert_by_key(
        spark, reviews_by_customer(clean), f"{root}/reviews_by_customer",
        ["customer_id", "review_date", "review_id"], cluster_by=["customer_id"], sort_by=["customer_id", "review_date", "review_id"],
    )
    upsert_by_key(
        spark, daily_product_reviews(clean), f"{root}/daily_product_reviews",
        ["review_date", "product_id"], partition_by="review_date",
    )
    upsert_by_key(
        spark, daily_customer_reviews(clean), f"{root}/daily_customer_reviews",
        ["review_date", "customer_id"], partition_by="review_date",
    )
    return _counts(spark, root, KEYED_TABLES, "table")


def review_document_load(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Clean leniently, then replace the three summary collections; returns (collection, rows).

    Each collection is stored clustered and sorted by its document id
    (product_id or customer_id), so row-group statistics act as the index
    for lookups by that id.
    """
    root = root.rstrip("/")
    lenient = clean_reviews_lenient(raw)
    write_table(product_ratings(lenient), f"{root}/product_ratings", cluster_by=["product_id"], sort_by=["product_id"])
    write_table(customer_review_counts(lenient), f"{root}/customer_review_counts", cluster_by=["customer_id"], sort_by=["customer_id"])
    write_table(
        monthly_product_reviews(lenient), f"{root}/monthly_product_reviews",
        cluster_by=["product_id"], sort_by=["product_id", "year", "month"],
    )
    return _counts(spark, root, DOCUMENT_COLLECTIONS, "collection")


def reviewer_retention(by_customer: DataFrame) -> DataFrame:
    """Customers by month of their first review who reviewed again in each later month.

    ``by_customer`` holds one row per review with customer_id and review_date.
    Reviews are reduced to one row per customer and month before customers'
    first months are found, so a busy customer stays small.
    """
    months = by_customer.select("customer_id", F.trunc("review_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        months.withColumn("cohort", first)
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
