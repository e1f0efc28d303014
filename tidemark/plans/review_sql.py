"""Reference SQL (DuckDB) for the review queries, over the raw ``reviews`` table.

The cleaning rules are restated in the ``CLEANED`` CTEs: a rating is the
integer part of an optionally signed decimal after trimming white space, a
date a real calendar date written yyyy-MM-dd, and only reviews whose
verified_purchase is exactly '1' count.
"""

from __future__ import annotations

from tidemark.plans.ad_sql import half_up

CLEANED = r"""
WITH typed AS (
    SELECT review_id, product_id, customer_id,
           CASE WHEN regexp_full_match(regexp_replace(star_rating, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(regexp_extract(regexp_replace(star_rating, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER)
           END AS star_rating,
           review_headline, review_body,
           CASE WHEN regexp_full_match(regexp_replace(review_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(regexp_replace(review_date, '^\s+|\s+$', '', 'g') AS DATE)
           END AS review_date
    FROM reviews
    WHERE verified_purchase = '1'
      AND coalesce(review_id, '') <> '' AND coalesce(product_id, '') <> ''
      AND coalesce(star_rating, '') <> '' AND coalesce(review_date, '') <> ''
),
lenient AS (
    SELECT review_id, product_id, customer_id, star_rating, review_headline, review_body, review_date,
           CAST(year(review_date) AS INTEGER) AS year, CAST(month(review_date) AS INTEGER) AS month
    FROM typed
),
strict AS (SELECT * FROM lenient WHERE star_rating IS NOT NULL AND review_date IS NOT NULL),
by_product AS (
    SELECT product_id, star_rating, review_id, review_headline, review_body FROM strict
    QUALIFY row_number() OVER (PARTITION BY product_id, star_rating, review_id
                               ORDER BY review_headline DESC NULLS LAST, review_body DESC NULLS LAST) = 1
),
by_customer AS (
    SELECT customer_id, review_date, review_id, product_id, star_rating, review_headline, review_body FROM strict
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, review_date, review_id
                               ORDER BY product_id DESC NULLS LAST, star_rating DESC NULLS LAST,
                                        review_headline DESC NULLS LAST, review_body DESC NULLS LAST) = 1
),
daily_products AS (SELECT review_date, product_id, count(*) AS reviews FROM strict GROUP BY ALL),
daily_customers AS (
    SELECT review_date, customer_id, count(*) AS reviews,
           count(*) FILTER (WHERE star_rating <= 2) AS hater_reviews,
           count(*) FILTER (WHERE star_rating > 3) AS backer_reviews
    FROM strict WHERE customer_id IS NOT NULL GROUP BY ALL
),
ratings AS (
    SELECT product_id, count(*) AS reviews, sum(star_rating) AS rating_sum, count(star_rating) AS rated
    FROM lenient GROUP BY product_id
),
customer_counts AS (SELECT customer_id, count(customer_id) AS reviews FROM lenient GROUP BY customer_id),
monthly AS (SELECT product_id, year, month, count(*) AS reviews FROM lenient GROUP BY ALL)
"""

PERIOD = "review_date BETWEEN DATE '2015-01-01' AND DATE '2015-06-30'"


def _top_customers(measure: str) -> str:
    return CLEANED + f"""
SELECT customer_id, CAST(sum({measure}) AS BIGINT) AS reviews FROM daily_customers WHERE {PERIOD}
GROUP BY customer_id ORDER BY reviews DESC, customer_id DESC LIMIT 10
"""


CLEAN_REVIEWS_STRICT_SQL = CLEANED + "SELECT * FROM strict"
CLEAN_REVIEWS_LENIENT_SQL = CLEANED + "SELECT * FROM lenient"
REVIEWS_BY_PRODUCT_SQL = CLEANED + "SELECT * FROM by_product"
REVIEWS_BY_CUSTOMER_SQL = CLEANED + "SELECT * FROM by_customer"
DAILY_PRODUCT_REVIEWS_SQL = CLEANED + "SELECT * FROM daily_products"
DAILY_CUSTOMER_REVIEWS_SQL = CLEANED + "SELECT * FROM daily_customers"
PRODUCT_REVIEWS_SQL = CLEANED + (
    "SELECT * FROM by_product WHERE product_id = '00FG0EJ69Q' AND star_rating = 5 ORDER BY star_rating, review_id"
)
CUSTOMER_REVIEWS_SQL = CLEANED + (
    "SELECT * FROM by_customer WHERE customer_id = '20000000' ORDER BY review_date, review_id"
)
TOP_PRODUCTS_SQL = CLEANED + f"""
SELECT product_id, CAST(sum(reviews) AS BIGINT) AS reviews FROM daily_products WHERE {PERIOD}
GROUP BY product_id ORDER BY reviews DESC, product_id DESC LIMIT 10
"""
TOP_REVIEWERS_SQL = _top_customers("reviews")
TOP_HATERS_SQL = _top_customers("hater_reviews")
TOP_BACKERS_SQL = _top_customers("backer_reviews")
PRODUCT_RATINGS_SQL = CLEANED + f"""
SELECT product_id, reviews, CAST({half_up('rating_sum * 10', 'rated')} AS DOUBLE) / 10 AS average_rating FROM ratings
"""
CUSTOMER_REVIEW_COUNTS_SQL = CLEANED + "SELECT * FROM customer_counts"
MONTHLY_PRODUCT_REVIEWS_SQL = CLEANED + "SELECT * FROM monthly"
PRODUCT_RATING_LOOKUP_SQL = PRODUCT_RATINGS_SQL.replace(
    "FROM ratings", "FROM ratings WHERE product_id = '00FG0EJ69Q'"
)
CUSTOMER_COUNT_LOOKUP_SQL = CLEANED + "SELECT * FROM customer_counts WHERE customer_id = '20000000'"
PRODUCT_MONTH_LOOKUP_SQL = CLEANED + (
    "SELECT * FROM monthly WHERE product_id = '00FG0EJ69Q' AND year = 2015 AND month = 6"
)
REVIEW_KEYED_LOAD_SQL = CLEANED + """
SELECT 'reviews_by_product' AS "table", CAST(count(*) AS BIGINT) AS rows FROM by_product
UNION ALL SELECT 'reviews_by_customer', count(*) FROM by_customer
UNION ALL SELECT 'daily_product_reviews', count(*) FROM daily_products
UNION ALL SELECT 'daily_customer_reviews', count(*) FROM daily_customers
"""
REVIEW_DOCUMENT_LOAD_SQL = CLEANED + """
SELECT 'product_ratings' AS collection, CAST(count(*) AS BIGINT) AS rows FROM ratings
UNION ALL SELECT 'customer_review_counts', count(*) FROM customer_counts
UNION ALL SELECT 'monthly_product_reviews', count(*) FROM monthly
"""


# Every statement above by query name.
STATEMENTS = {name[: -len("_SQL")].lower(): sql for name, sql in dict(globals()).items() if name.endswith("_SQL")}
