"""Row normalisation shared by the tests that compare Spark with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

JSON_COLUMNS = {"events", "json", "value"}


def norm(v, col: str):
    """A comparable form of one value: floats and decimals to 6 places, JSON text canonical."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if col in JSON_COLUMNS and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def sorted_rows(names, rows) -> list[tuple]:
    out = [tuple(norm(v, c) for v, c in zip(r, names)) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
