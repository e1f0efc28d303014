"""Token ids in ORC files, in ascending document order.

Every document's ids end with an end id. The files hold one row per document;
ORC packs the ids with its integer run-length encoding, keeps minimum and
maximum document ids per stripe and row group, and a Bloom filter on document
ids, so that readers take whole stripes in parallel and skip those without
the documents they look for.
"""

from __future__ import annotations

import functools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.batches import id_bytes, joined, list_column, text_slices
from tidemark.llm.word_vocabulary import vocabulary_path

FILE = "byte_bpe_50k.json"
#: Id 0, which ends every document.
END = id_bytes([0])
CACHED = 1_000_000
#: The characters that Unicode calls white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that no token crosses: white space with what follows it, where a letter or digit before
#: a punctuation mark ends the stretch too, so that words are met again whatever follows them.
#: The first alternative finds most words at once, as the others would, without trying their letters twice.
_CHUNK = re.compile(
    f" [0-9A-Za-zÀ-ÖØ-öø-ÿ]++(?=[ \\n!-/:-@\\[-`{{-~])|[{_SPACE}]*+[^\\W_]++(?=[.,;:!?])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+"
)
WRITE_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.compress": "ZSTD",
}


class ByteEncoder:
    """Encodes texts with the tokenizers library, asking it once for each stretch between white space."""

    def __init__(self, path: str):
        # Tasks keep all cores busy already; the library's own threads only add work.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: The ids of stretches met lately, and of those met before them.
        self.seen: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _fill(self, parts: set[str]) -> None:
        again = parts & self.earlier.keys()
        self.seen.update((part, self.earlier[part]) for part in again)
        asked = list(parts - again)
        found = self.tokenizer.encode_batch_fast(asked, add_special_tokens=False)
        self.seen.update((part, id_bytes(e.ids)) for part, e in zip(asked, found))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text and the end id, as ``id_bytes``."""
        if len(self.seen) >= CACHED // 2:
            self.earlier, self.seen = self.seen, {}
        if any(special in text for special in self.special):
            return id_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids) + END
        return joined(_CHUNK.findall(text), self.seen, self._fill) + END


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def write_token_files(docs: DataFrame, path: str, folder: str | None = None) -> None:
    """Encode every whole text of (doc_id, text) and write the ids to ORC files below ``path``.

    Rows are dealt out by ranges of doc_id, so files in name order hold
    ascending ids; a null doc_id comes first, and rows repeating an id stay
    beside each other, ordered by a hash of their text. Null and empty texts
    hold the end id only. Each row also keeps its file part and the number of
    ids before it in that part, from which readers find its place in the whole.
    """

    def run(batches):
        encoder = _encoder(vocabulary_path(FILE, folder))
        part, before = TaskContext.get().partitionId(), 0
        for piece in text_slices(batches):
            ids = [encoder.encode(text) for text in piece.column("text").to_pylist()]
            counts = [len(row) // 4 for row in ids]
            ends = before + np.cumsum(counts, dtype=np.int64)
            yield pa.record_batch(
                [
                    piece.column("doc_id"),
                    pa.array(np.full(len(counts), part, np.int32)),
                    pa.array(ends - counts),
                    pa.array(counts, pa.int32()),
                    list_column(ids),
                ],
                ["doc_id", "part", "part_start", "n_tokens", "token_ids"],
            )
            before = int(ends[-1])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(run, "doc_id bigint, part int, part_start bigint, n_tokens int, token_ids array<int>")
        .write.options(**WRITE_OPTIONS)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: (doc_id, start, n_tokens, token_ids).

    ``start`` counts the ids of all documents before this one. A filter on
    doc_id reaches the stripes' statistics and Bloom filters. The starts of
    the parts are one row per written part.
    """
    rows = spark.read.schema(
        "doc_id bigint, part int, part_start bigint, n_tokens int, token_ids array<int>"
    ).orc(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "token_ids"
    )


def add_checksums(tokens: DataFrame) -> DataFrame:
    """Add ``ids_crc32``: the unsigned crc32 of the ids as little-endian 32-bit integers."""

    def run(batches):
        for batch in batches:
            ids = batch.column("token_ids")
            data = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            offsets = ids.offsets.to_pylist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(run, "doc_id bigint, start bigint, n_tokens int, ids_crc32 bigint")
