"""Near copies by SimHash fingerprints and covering bit masks.

Each bit position has a non-zero label of three bits, and each of the seven
non-zero masks keeps the positions whose label has an odd number of bits in
common with it.  Two differing positions have two labels, and some mask is
even with both.  So fingerprints that differ in at most two bits are equal
under some mask: every such pair meets in one of seven tables, without
exception, where random masks only make that likely.

Nearly all fingerprints have no company in any table and are done.  For the
others a meeting point settles the distance: two fingerprints differ in at
most two bits exactly if changing at most one bit in each makes them equal.
Grouping by these points links everything within the radius, and no bucket is
ever compared pair by pair, however full it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tributary.llm.components import connected
from tributary.llm.hashing import SPACE_BYTES
from tributary.llm.tables import map_texts, read_table, saved

WORDS = 3
SEED = 42
BITS = 64
BLOCK_BYTES = 1 << 20


def signed_bits(bits: Iterator[int]) -> int:
    """The bits at these positions as the signed integer that Spark holds."""
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


# Seven masks that cover every pair of positions: some mask leaves out both.
MASKS = [signed_bits(i for i in range(BITS) if ((i % 7 + 1) & v).bit_count() % 2) for v in range(1, 8)]


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in blocks, each with the last words of the block before."""
    start, last = 0, []
    while start < len(text):
        end = start + BLOCK_BYTES
        while end < len(text) and text[end] not in SPACE_BYTES:
            end += 1
        words = last + text[start:end].split()
        yield words
        start, last = end, words[-(WORDS - 1) :]


def fingerprint(text: bytes) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles."""
    ones, total, words = np.zeros(BITS, dtype=np.int64), 0, []
    for words in word_blocks(text.lower()):
        hashes = [xxh64_intdigest(b" ".join(run), SEED) for run in zip(*(words[i:] for i in range(WORDS)), strict=False)]
        total += len(hashes)
        ones += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    if not total:
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def near_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most two bits.

    Returns one row per row of ``docs``: its id, ``fingerprint`` as 16 hex
    digits and ``component_id``, the smallest id in its group.

    A-Z count as lower case, and shingles have three words.  A text with fewer
    words is one shingle.  One without words, or null, has the fingerprint
    zero, which links like any other.  Rows with a null id take part; a group
    without any other id has a null ``component_id``.  Other columns are
    ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def read(part: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(text) for text in part.column(1).cast(pa.binary()).to_pylist()], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["id", "node"])

    known = saved(map_texts(texts, read, f"id {kind}, node BIGINT"), "fingerprints")
    least = saved(known.groupBy("node").agg(F.min("id").alias("id")), "distinct_fingerprints")

    keys = F.array(*(F.struct(F.lit(table).alias("table"), F.col("node").bitwiseAND(F.lit(mask)).alias("key")) for table, mask in enumerate(MASKS)))
    entries = least.select("node", F.inline(keys))
    buckets = entries.groupBy("table", "key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    company = entries.join(buckets, ["table", "key"], "left_semi").select("node").distinct()

    changes = F.array(F.lit(0).cast("long"), *(F.lit(signed_bits([bit])) for bit in range(BITS)))
    points = company.select("node", F.explode(F.transform(changes, lambda bit: F.col("node").bitwiseXOR(bit))).alias("point"))
    meeting = points.groupBy("point").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last").select("point", F.col("first").alias("a"))
    links = points.join(meeting, "point").where("node != a").select("a", F.col("node").alias("b")).distinct()

    named = least.join(connected(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = named.join(lowest, "component").select("node", "component_id")
    digits = F.lower(F.lpad(F.hex("node"), BITS // 4, "0"))
    return known.join(groups, "node").select(F.col("id").alias(id_column), digits.alias("fingerprint"), "component_id")


def group_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    return near_groups(read_table(spark, tables_dir, "documents"))
