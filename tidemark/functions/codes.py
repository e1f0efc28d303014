"""The fixed code lists shared by every ad table.

Locations, interests and devices are stored as small integer codes. The lists
are fixed: names met in the data never add, drop or renumber a code, and an
unknown name (other spelling, case or spacing) encodes to NULL.

Encoding is a literal map lookup inside the projection, so it stays in
whole-stage code generation and needs no join or broadcast at all.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Location names and their codes.
LOCATION_CODES = {"UK": 1, "USA": 2, "Germany": 3, "Australia": 4, "India": 5}

# Interest (ad category) names and their codes.
INTEREST_CODES = {
    "Fashion": 1,
    "Gaming": 2,
    "Travel": 3,
    "Education": 4,
    "Technology": 5,
    "Health": 6,
    "Finance": 7,
    "Sports": 8,
}

# Device names and their codes.
DEVICE_CODES = {"Mobile": 1, "Desktop": 2, "Tablet": 3}

DIMENSIONS = {"location": LOCATION_CODES, "interest": INTEREST_CODES, "device": DEVICE_CODES}


def _map_literal(pairs) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def encode(dimension: str, name: Column | str) -> Column:
    """Code of ``name`` in ``dimension``; exact and case-sensitive, else NULL."""
    col = F.col(name) if isinstance(name, str) else name
    lookup = _map_literal(DIMENSIONS[dimension].items())
    return F.try_element_at(lookup, col).cast("int")


def decode(dimension: str, code: Column | str) -> Column:
    """Name of ``code`` in ``dimension``, NULL for an unknown code."""
    col = F.col(code) if isinstance(code, str) else code
    lookup = _map_literal((v, k) for k, v in DIMENSIONS[dimension].items())
    return F.try_element_at(lookup, col.cast("int"))


def dimension_table(spark: SparkSession) -> DataFrame:
    """All codes as rows (dimension, id, name)."""
    rows = [(dim, code, name) for dim, codes in DIMENSIONS.items() for name, code in codes.items()]
    return spark.createDataFrame(rows, "dimension string, id int, name string")
