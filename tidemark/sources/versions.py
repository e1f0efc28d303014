"""Parquet tables that readers only ever see as whole versions.

The files of a write go into new folders, and a small version file then lists
all folders that make up the table. Readers take the newest version file, so a
job that stops at any point leaves the table as it was, and a table can be
written while it is read. A partitioned table has one folder per write and
partition value; replacing a value's rows touches no other value's folders.

Folders that a version no longer lists stay on disk for readers of older
versions; ``superseded`` names them for whoever cleans up. One writer per table
is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import COMPRESSION

VERSIONS = "_versions"
#: The partition column that tells the writes apart.
WRITE = "_write"


class VersionedTable:
    """The table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._paths = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._paths(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _matching(self, pattern: str) -> list[str]:
        found = self._files.globStatus(self._paths(f"{self.path}/{pattern}"))
        return [status.getPath().getName() if "/" not in pattern else str(status.getPath()) for status in found or []]

    def _latest(self) -> dict | None:
        names = self._matching(f"{VERSIONS}/*.json")
        if not names:
            return None
        stream = self._files.open(self._paths(max(names)))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def exists(self) -> bool:
        return self._latest() is not None

    def batches(self) -> list[str]:
        """The names of the batches that went into the table."""
        return (self._latest() or {"batches": []})["batches"]

    def read(self) -> DataFrame:
        """The newest version. Filters on the partition column choose folders before any file is opened."""
        version = self._latest()
        if version is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self._rows(version)

    def snapshot(self) -> tuple[DataFrame | None, list[str]]:
        """The rows and the batches of one and the same version, None and no batches where there is no table."""
        version = self._latest()
        return (None, []) if version is None else (self._rows(version), version["batches"])

    def _rows(self, version: dict) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        if not version["folders"]:
            return self.spark.createDataFrame([], schema)
        return self._scan(version, version["folders"]).select(*schema.names)

    def _scan(self, version: dict, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version["schema"]).add(WRITE, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def write(
        self, rows: DataFrame, by: str | None = None, keep: str = "none", batch: str | None = None, replace: Iterable = ()
    ) -> None:
        """Add ``rows``, as they are distributed and sorted, and publish the new version.

        ``by`` is the partition column. Of the rows stored before, ``keep``
        keeps "none", "all", or those of "other" partition values; values in
        ``replace`` are replaced even if ``rows`` has none of them. ``batch``
        names what is written; a batch that went in before is left out.
        """
        before = self._latest() or {"number": 0, "folders": [], "batches": []}
        if batch is not None and batch in before["batches"]:
            return
        name = uuid.uuid4().hex[:12]
        self._write_folders(rows, by, name)
        new = self._folders_of(name, by)
        kept: Iterable[str] = before["folders"] if keep != "none" else ()
        if keep == "other":
            replaced = {folder.rpartition("/")[0] for folder in new} | {f"{by}={value}" for value in replace}
            kept = [folder for folder in kept if folder.rpartition("/")[0] not in replaced]
        self._publish(
            {
                "number": before["number"] + 1,
                "schema": json.loads(rows.schema.json()),
                "folders": [*kept, *new],
                "batches": before["batches"] + ([batch] if batch is not None else []),
            }
        )

    def _write_folders(self, rows: DataFrame, by: str | None, name: str) -> None:
        if by is None:
            rows.write.parquet(f"{self.path}/{WRITE}={name}", compression=COMPRESSION)
        else:
            parted = rows.withColumn(WRITE, F.lit(name)).write.mode("append").partitionBy(by, WRITE)
            parted.parquet(self.path, compression=COMPRESSION)

    def _folders_of(self, name: str, by: str | None) -> list[str]:
        if by is None:
            return [f"{WRITE}={name}"]
        return ["/".join(folder.rsplit("/", 2)[1:]) for folder in self._matching(f"*/{WRITE}={name}")]

    def _publish(self, version: dict) -> None:
        """Write the version file aside, then give it its name in one step."""
        final = self._paths(f"{self.path}/{VERSIONS}/{version['number']:012d}.json")
        aside = self._paths(f"{self.path}/{VERSIONS}/_{uuid.uuid4().hex}")
        stream = self._files.create(aside)
        try:
            data = json.dumps(version).encode()
            stream.write(bytearray(data), 0, len(data))
        finally:
            stream.close()
        if not self._files.rename(aside, final):
            raise RuntimeError(f"another job has written {final}")

    def delete(self, condition: Column, by: str | None = None) -> None:
        """Publish a version without the rows that meet ``condition``; folders without such rows stay in use.

        Rows for which the condition is null stay.
        """
        version = self._latest()
        if version is None or not version["folders"]:
            return
        matches = F.coalesce(condition, F.lit(False))
        folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
        found = self._scan(version, version["folders"]).where(matches).select(folder.alias("folder")).distinct().collect()
        holding = [unquote(row["folder"]) for row in found]
        touched = [f for f in version["folders"] if any(path.endswith(f"/{unquote(f)}") for path in holding)]
        if touched:
            left = self._scan(version, touched).where(~matches).select(*StructType.fromJson(version["schema"]).names)
            name = uuid.uuid4().hex[:12]
            self._write_folders(left, by, name)
            folders = [f for f in version["folders"] if f not in touched]
            self._publish({**version, "number": version["number"] + 1, "folders": folders + self._folders_of(name, by)})

    def superseded(self) -> list[str]:
        """Folders below the table that its newest version doesn't use."""
        used = set((self._latest() or {"folders": []})["folders"])
        found = [*self._matching(f"{WRITE}=*"), *("/".join(f.rsplit("/", 2)[1:]) for f in self._matching(f"*/{WRITE}=*"))]
        return sorted(f"{self.path}/{folder}" for folder in found if folder not in used)
