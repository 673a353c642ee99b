"""Fuzzy deduplication of lines across documents.

A line's character shingles give a MinHash signature, whose bands name the
buckets that the line enters.  In a bucket, all lines are compared exactly, and
only the links that connect similar ones leave the task.  Links between similar lines form components, and of each
component one line stays: the first, by document id and position.  Short lines are too
short to be similar, so only exact repeats of them go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import connected
from tributary.llm.hashing import IS_SPACE, mix, run_hashes, signed, text_bytes
from tributary.llm.ngram_join import count_bins, crowded, node_bins
from tributary.llm.tables import in_slices, map_arrow, map_texts, read_table, saved, set_apart

SHINGLE = 8
PERCENT = 80
# Lines of this similarity miss all buckets once in 560 times.
BANDS, ROWS = 12, 4
# Shorter lines have too few shingles to compare; only equal ones count as repeats.
MIN_CHARACTERS = 20
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
SEEN_AT_ONCE = 1_000_000
COLUMNS_AT_ONCE = 8192
# Larger buckets are cut into blocks of about so many lines; every two blocks meet in a task.
BLOCK_LINES = 1024


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line, and its row."""
    breaks = np.flatnonzero(data == 10)
    rows = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    starts, ends = np.concatenate([offsets[:-1], breaks + 1]), np.concatenate([offsets[1:], breaks])
    order = np.lexsort((starts, rows))
    return starts[order], ends[np.lexsort((ends, rows))], rows[order]


def line_shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle of every line, and its line."""
    counts = np.maximum(ends - starts - SHINGLE + 1, 1)
    lines = np.repeat(np.arange(len(starts)), counts)
    first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts)
    return run_hashes(data, first, np.minimum(first + SHINGLE, ends[lines]), False), lines


def signatures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One-permutation MinHash: each shingle's hash picks a slot and competes in it.

    A slot without a shingle borrows from the next one that has some.
    """
    slots = BANDS * ROWS
    hashes, lines = line_shingles(data, starts, ends)
    table = np.full(len(starts) * slots, EMPTY)
    np.minimum.at(table, lines * slots + (hashes % np.uint64(slots)).astype(np.int64), hashes)
    table = table.reshape(len(starts), slots)
    partly = np.flatnonzero((table == EMPTY).any(axis=1))
    while len(partly):
        part = table[partly]
        table[partly] = np.where(part == EMPTY, np.roll(part, -1, axis=1), part)
        partly = partly[(table[partly] == EMPTY).any(axis=1)]
    return table


def _lines(part: pa.RecordBatch, column: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts, ends, rows, positions and keys of the lines with text and at least so many characters."""
    data, offsets = text_bytes(part.column(column))
    starts, ends, rows = line_spans(data, offsets)
    position = np.arange(len(rows)) - np.searchsorted(rows, rows)
    characters, filled = (np.concatenate([[0], np.cumsum(x)]) for x in ((data & 0xC0) != 0x80, ~IS_SPACE[data]))
    chosen = (characters[ends] - characters[starts] >= least) & (filled[ends] > filled[starts])
    starts, ends = starts[chosen], ends[chosen]
    keys = signed(run_hashes(data, starts, ends, False))
    return data, starts, ends, rows[chosen], position[chosen], keys


def link_bucket(keys: np.ndarray, hashes: np.ndarray, lines: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the similar lines of one bucket, as a forest.

    ``hashes`` are the shingles of the lines numbered ``lines``.  A table of
    lines by shingles, times itself, counts what every two lines share.
    """
    found, column = np.unique(hashes, return_inverse=True)
    shared = np.zeros((len(keys), len(keys)), dtype=np.float32)
    for start in range(0, len(found), COLUMNS_AT_ONCE):
        own = (column >= start) & (column < start + COLUMNS_AT_ONCE)
        held = np.zeros((len(keys), min(COLUMNS_AT_ONCE, len(found) - start)), dtype=np.float32)
        held[lines[own], column[own] - start] = 1
        shared += held @ held.T
    sizes = shared.diagonal()
    similar = np.float64(100 + PERCENT) * shared >= np.float64(PERCENT) * (sizes[:, None] + sizes)
    group = np.arange(len(keys))
    for i in range(len(keys) - 1):
        others = np.flatnonzero(similar[i] & (group != group[i]))
        for j in others[np.unique(group[others], return_index=True)[1]] if len(others) else ():
            yield keys[i], keys[j]
            group[group == group[j]] = group[i]


def link_lines(part: pa.RecordBatch) -> pa.RecordBatch:
    """The links in all buckets of ``part`` (``bucket``, ``node``, ``line``), which is sorted by bucket."""
    data, offsets = text_bytes(part.column(2))
    hashes, lines = line_shingles(data, offsets[:-1], offsets[1:])
    buckets, nodes = part.column(0).to_numpy(), part.column(1).to_numpy()
    edges = np.concatenate([[0], np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, [part.num_rows]])
    links = []
    for s, e, first, last in zip(edges[:-1], edges[1:], *(np.searchsorted(lines, x) for x in (edges[:-1], edges[1:])), strict=True):
        if e > s + 1:
            links += link_bucket(nodes[s:e], hashes[first:last], lines[first:last] - s)
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same sorted rows in batches that end where a bucket ends."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = batch.column(0).to_numpy()
        last = int(np.searchsorted(buckets, buckets[-1]))
        if waiting and (last or waiting[-1].column(0)[0].as_py() != buckets[0]):
            ends = int(np.searchsorted(buckets, waiting[-1].column(0)[0].as_py(), side="right"))
            yield pa.concat_batches([*waiting, batch.slice(0, ends)])
            waiting, batch, last = [], batch.slice(ends), last - ends
        if last > 0:
            yield batch.slice(0, last)
        waiting.append(batch.slice(max(last, 0)))
    if waiting:
        yield pa.concat_batches(waiting)


def similar_lines(texts: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every line key that has similar other lines."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in in_slices(batches, 0, 1_000_000):
            data, starts, ends, _, _, keys = _lines(part, 0, MIN_CHARACTERS)
            fresh = []
            for i, key in enumerate(keys.tolist()):
                if key not in seen:  # a frequent line enters its buckets once per task
                    seen.add(key)
                    fresh.append(i)
            if len(seen) > SEEN_AT_ONCE:
                seen.clear()
            if not fresh:
                continue
            table = signatures(data, starts[fresh], ends[fresh])
            buckets = np.zeros((len(fresh), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                buckets = mix(buckets ^ table[:, i::ROWS])
            sizes = np.maximum(ends[fresh] - starts[fresh] - SHINGLE + 1, 1).astype(np.int32)
            columns = [signed(buckets.ravel()), np.repeat(keys[fresh], BANDS), np.zeros(buckets.size, np.int32), np.repeat(sizes, BANDS)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["region", "node", "place", "size"])

    # Repeated shingles make a set smaller than its line, so sizes can't rule out a pair here.
    entries = map_arrow(texts, enter, "region BIGINT, node BIGINT, place INT, size INT").withColumn("size", F.lit(1))
    members = saved(crowded(entries), "line_buckets")
    used = members.select("node").union(members.select("center.node"))
    needed = texts.sparkSession.sparkContext.broadcast(count_bins(used, lambda part: node_bins(part.column(0).to_numpy())) > 0)

    def collect_lines(part: pa.RecordBatch) -> pa.RecordBatch:
        data, starts, ends, _, _, keys = _lines(part, 0, MIN_CHARACTERS)
        own = np.flatnonzero(needed.value[node_bins(keys)])
        own = own[np.unique(keys[own], return_index=True)[1]]
        found = [data[starts[i] : ends[i]].tobytes() for i in own]
        return pa.RecordBatch.from_arrays([pa.array(keys[own]), pa.array(found, pa.binary())], ["node", "line"])

    lines = saved(map_texts(texts, collect_lines, "node BIGINT, line BINARY").groupBy("node").agg(F.first("line").alias("line")), "lines")

    entered = members.select("region", "node").union(members.select("region", "center.node")).distinct()
    # Buckets that hold the same lines are one.
    held = entered.groupBy("region").agg(F.bit_xor(F.xxhash64("node")).alias("lines"), F.ceil(F.count("*") / BLOCK_LINES).alias("blocks"))
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = entered.join(held, "region").select("lines", "blocks", "node").distinct().select("lines", "node", own.alias("own"), other.alias("other"))
    bucket = F.xxhash64("lines", F.least("own", "other"), F.greatest("own", "other"))
    met = dealt.select(bucket.alias("bucket"), "node").join(lines, "node").select("bucket", "node", "line")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(link_lines, whole_buckets(batches))

    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return connected(map_arrow(met.repartition(parts, "bucket").sortWithinPartitions("bucket"), link, "a BIGINT, b BIGINT"))


def dedupe_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat or nearly repeat an earlier one.

    The first line of each component stays, by document id and position.
    Of lines with less than 20 characters only exact repeats go, and blank lines
    always stay.  ``n_removed_lines`` is added; a
    document whose lines all go has an empty text.  A null text stays null.
    Rows with equal ids, or with null ids, count as one document.
    """
    docs = docs.drop("n_removed_lines")
    given = docs.columns
    docs, (id_column, text_column) = set_apart(docs, id_column, text_column)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    groups = similar_lines(texts.select("text"))

    def locate(part: pa.RecordBatch) -> pa.RecordBatch:
        _, _, _, rows, position, keys = _lines(part, 1, 1)
        return pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), pa.array(position), pa.array(keys)], ["id", "position", "node"])

    found = saved(map_texts(texts, locate, f"id {kind}, position BIGINT, node BIGINT"), "line_places")
    named = found.join(groups, "node", "left").select("id", "position", F.coalesce("component", "node").alias("component"))
    first = named.groupBy("component").agg(F.min(F.struct("id", "position")).alias("first"), F.count("*").alias("count")).where("count > 1")
    extra = named.join(first, "component").where("NOT (id <=> first.id AND position = first.position)")
    removed = extra.groupBy("id").agg(F.collect_set("position").alias("removed")).withColumnRenamed("id", "removed_id")

    joined = docs.join(removed, F.col(id_column).eqNullSafe(F.col("removed_id")), "left")
    rest = F.array_join(F.filter(F.split(text_column, "\n"), lambda line, i: ~F.array_contains("removed", i.cast("long"))), "\n")
    text = F.when(F.col("removed").isNull(), F.col(text_column)).otherwise(rest)
    columns = [text.alias(name) if name == text_column else F.col(f"`{name}`") for name in docs.columns]
    return joined.select(*columns, F.coalesce(F.size("removed"), F.lit(0)).cast("long")).toDF(*given, "n_removed_lines")


def dedupe_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many it lost."""
    return dedupe_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
