"""Every query with a DuckDB statement returns exactly the statement's rows.

Runs on the smallest scale and on the odd tables (nulls, repeated rows,
repeated keys). The statements restate each query's rules in plain SQL over
the raw tables; they live beside the query code in ``tidemark.plans``.
"""

from __future__ import annotations

import duckdb
import pytest

from rows import sorted_rows
from tidemark import queries
from tidemark.plans import ad_sql, message_sql, review_sql

TABLES = ["ad_campaigns", "ad_users", "ad_events", "reviews", "tweets", "tweet_messages"]
STATEMENTS = {**ad_sql.STATEMENTS, **review_sql.STATEMENTS, **message_sql.STATEMENTS}
FOLDERS = ["sf0.001", "odd"]


def _duckdb(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    rel = _duckdb(data_dir).execute(STATEMENTS[name])
    want_cols = [d[0] for d in rel.description]
    want = sorted_rows(want_cols, rel.fetchall())
    df = getattr(queries, name)(spark, data_dir)
    assert df.columns == want_cols
    got = sorted_rows(df.columns, [tuple(r) for r in df.collect()])
    assert got == want
