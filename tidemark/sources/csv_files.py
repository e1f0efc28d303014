"""CSV readers and writers that keep text exactly as written.

Spark's CSV defaults lose data: the writer trims leading and trailing white
space, and the reader cannot split a record that holds a quoted line break.
These helpers set the options that keep spaces, doubled quotes and line
breaks intact in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.ranking import number_rows
from tidemark.sources.raw import RAW_SCHEMAS

# Options shared by every CSV read and write: RFC 4180 quoting with doubled quotes.
QUOTING = {"quote": '"', "escape": '"'}

# Write options that keep white space at either end of a value.
WRITE_OPTIONS = {
    **QUOTING,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Read options for files whose quoted values may span lines.
READ_OPTIONS = {
    **QUOTING,
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

#: Stands for an empty text while files are read; no value holds this control character alone.
EMPTY = "\x1a"


def read_csv(spark: SparkSession, path: str, schema: str, by_header: bool = True) -> DataFrame:
    """Read CSV files into the columns of ``schema``.

    With ``by_header`` the files are read with column names from their header
    line and every value as text; each schema column is then taken by name
    and typed with ``try_cast``, so a file with its columns in another order
    still lands right, a column the file lacks is NULL, and an unreadable
    number is NULL rather than an error. Without it the columns are taken by
    position and the header line is skipped.

    A ``multiLine`` CSV file is read by one task per file; convert large
    exports to Parquet once and run the jobs on that.
    """
    if not by_header:
        return spark.read.options(**READ_OPTIONS).option("enforceSchema", "true").schema(schema).csv(path)
    text = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    fields = StructType.fromDDL(schema).fields
    return text.select(
        *[
            (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in text.columns else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in fields
        ]
    )


def read_review_export(spark: SparkSession, path: str) -> DataFrame:
    """The review export, columns matched by header name."""
    return read_csv(spark, path, RAW_SCHEMAS["reviews"], by_header=True)


def read_tweet_file(spark: SparkSession, path: str) -> DataFrame:
    """The tweet file, seven text columns taken by position, header skipped."""
    return read_csv(spark, path, RAW_SCHEMAS["tweets"], by_header=False)


def read_numbered_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Raw ad table ``table`` from its CSV files, with ``line_no`` counting records from 1.

    Fields are taken by position and header lines skipped. Records count
    through the files in name order. Quoted empty values are empty texts, bare
    ones NULL, and values that don't fit their column's type NULL as well.
    Files whose values may span lines are read by one task each, so a record's
    place in its file is certain; deliver large tables as several files.
    """
    fields = [f for f in StructType.fromDDL(RAW_SCHEMAS[table]).fields if f.name != "line_no"]
    texts = ", ".join(f"{f.name} string" for f in fields)
    lines = spark.read.options(**READ_OPTIONS).option("emptyValue", EMPTY).schema(texts).csv(path)
    placed = lines.select(
        *(F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in fields),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_place"),
    )
    return number_rows(placed, ["_file", "_place"], "line_no").drop("_file", "_place")


def write_ordered_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with CSV parts whose name order is the row order of ``df``.

    A DataFrame that ends in ``orderBy`` is range-partitioned and sorted, and
    each task writes its range as one part, so part names follow the order
    and no task holds more than its range. Every part starts with the header
    line. ``read_ordered_csv`` reads the rows back in that order.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_ordered_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV parts back in file order: by part path, split start, then position in the split."""
    rows = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return (
        rows.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
        .orderBy("_file", "_block", "_pos")
        .drop("_file", "_block", "_pos")
    )
