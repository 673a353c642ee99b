"""Hard negatives for training embeddings, by an inverted multi-index.

Each half of a vector has a codebook of its own, and two codewords name a
cell.  What a query can score in a cell is at most the sum of two half scores,
each with the radius of its codeword.  A heap visits the cells by falling
sums.  A search ends when its results are certified: no cell that is left can
hold a better row of the wanted range.  So results are exact, whatever the
codebooks.

The rows are dealt by cell into shards of bounded size, and the queries into
blocks.  Each block meets each shard in one task, and the best rows of all
shards make the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.tables import map_arrow, saved

# Vectors are scaled by this and rounded down, so that scores are exact.
SCALE = 256
LARGEST = 1 << 27
TAKE = 5
# Scores of negatives, in percent of the positive's.
LEAST, MOST = 80, 100
CODEWORDS = 16
# The codebooks are fitted on so many rows at most; the index holds all rows.
SAMPLE = 10_000
SHARD_ROWS = 4096
BLOCK_ROWS = 4096
ROWS_AT_ONCE = 512


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as the rows of a matrix; short ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def fit_codebook(sample: np.ndarray) -> np.ndarray:
    """Codewords of one half, by a few steps of k-means from evenly spread rows."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    words = sample[np.linspace(0, len(sample) - 1, min(CODEWORDS, len(sample))).astype(int)].astype(float)
    for _ in range(10):
        own = closest(sample, words)
        for i in range(len(words)):
            if (own == i).any():
                words[i] = sample[own == i].mean(axis=0)
    return words


def closest(rows: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(axis=1) - 2.0 * (rows @ words.T), axis=1)


def by_falling_sum(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of an entry of each array, by falling sum, as (sum, place, place)."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap, reached = [(-first[a[0]] - second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        total, i, j = heappop(heap)
        yield -total, int(a[i]), int(b[j])
        for place in ((i + 1, j), (i, j + 1)):
            if place[0] < len(a) and place[1] < len(b) and place not in reached:
                reached.add(place)
                heappush(heap, (-first[a[place[0]]] - second[b[place[1]]], *place))


class Shard:
    """Some rows of the index, in the order of their cells."""

    def __init__(self, rows: pa.Table, codebooks: list[np.ndarray]):
        self.codebooks, self.half = codebooks, codebooks[0].shape[1]
        width = self.half + codebooks[1].shape[1]
        rows = rows.sort_by("cell")
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = matrix(rows["vector"], width)
        cells = rows["cell"].to_numpy()
        own, starts = np.unique(cells, return_index=True)
        self.cells = dict(zip(own.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(cells)], strict=True), strict=True))
        self.radii = []
        for words, part, places in zip(codebooks, self.halves(self.vectors), np.divmod(cells, len(codebooks[1])), strict=True):
            radii = np.full(len(words), -np.inf)  # a codeword without rows here bounds nothing
            np.maximum.at(radii, places, np.linalg.norm(part - words[places], axis=1))
            self.radii.append(radii)

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., : self.half], vectors[..., self.half :]

    def visit(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Places of rows, and the most that the rows after them can score."""
        bounds = []
        for part, words, radii in zip(self.halves(query), self.codebooks, self.radii, strict=True):
            bounds.append(np.where(np.isinf(radii), -np.inf, words @ part + (np.linalg.norm(part) + 1e-6) * radii))
        places: list[np.ndarray] = []
        for bound, i, j in by_falling_sum(*bounds):
            if bound == -np.inf:
                break
            cell = self.cells.get(i * len(self.codebooks[1]) + j)
            if cell is None:
                continue
            if sum(map(len, places)) >= ROWS_AT_ONCE:
                yield np.concatenate(places), bound + 1 + abs(bound) * 1e-9
                places = []
            places.append(np.arange(*cell))
        if places:
            yield np.concatenate(places), -np.inf

    def search(self, query: np.ndarray, own_id: int, label: int, same_label: bool, ranges: list[dict], take: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each range of scores its place, and ids and scores of its best rows."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ranges)
        for places, rest in self.visit(query):
            places = places[((self.labels[places] == label) == same_label) & (self.ids[places] != own_id)]
            ids, scores = self.ids[places], self.vectors[places] @ query
            certified = True
            for i, limits in enumerate(ranges):
                inside = (100 * scores >= limits["low"]) & (100 * scores <= limits["high"])
                found = np.concatenate([best[i][0], ids[inside]]), np.concatenate([best[i][1], scores[inside]])
                order = np.lexsort((found[0], -found[1]))[:take]
                best[i] = found[0][order], found[1][order]
                certified &= 100 * rest < limits["low"] or (len(order) == take and rest < best[i][1][-1])
            if certified:
                break
        for i, (ids, scores) in enumerate(best):
            yield i, ids, scores


def best_rows(index: DataFrame, queries: DataFrame, codebooks: list[np.ndarray], shards: int, same_label: bool, take: int) -> DataFrame:
    """The ``take`` best rows of each query and range: ``query``, ``place``, ``found``, ``score`` and ``rank``.

    ``queries`` has ``id``, ``label``, ``vector`` and ``ranges`` of scores, in hundredths.
    """
    blocks = queries.count() // BLOCK_ROWS + 1
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def meet(questions: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if questions.num_rows and rows.num_rows:
            shard = Shard(rows, codebooks)
            vectors = matrix(questions["vector"], shard.vectors.shape[1])
            for own_id, label, query, ranges in zip(questions["id"].to_pylist(), questions["label"].to_pylist(), vectors, questions["ranges"].to_pylist(), strict=True):
                for place, ids, scores in shard.search(query, own_id, label, same_label, ranges, take):
                    out.append((np.full(len(ids), own_id), np.full(len(ids), place), ids, scores))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 4
        return pa.table({name: pa.array(x.astype(np.int64)) for name, x in zip(("query", "place", "found", "score"), columns, strict=True)})

    found = asked.groupBy("block", "shard").cogroup(held.groupBy("block", "shard")).applyInArrow(meet, "query BIGINT, place BIGINT, found BIGINT, score BIGINT")
    order = Window.partitionBy("query", "place").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def mine_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", take: int = TAKE) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    An anchor's positives are the ``take`` best other rows of its label.  For
    each, the ``take`` best rows of other labels are returned that score 80 to
    100 percent of the positive's score: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    Scores are inner products of the vectors, scaled by 256 and rounded down;
    ties go to the smaller id.

    Ids are integers.  Rows with a null id, label, vector or component, or a
    component that isn't finite, take no part.  Of rows with the same id, the
    one with the least label and vector counts.  Short vectors end in zeros.
    Scaled components are held within 2**27, so that scores fit 64 bits.
    Other columns are ignored.
    """
    whole = F.transform(F.col(vector_column), lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), SCALE * x.cast("double")))))
    usable = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    anchor = F.coalesce(is_anchor, F.lit(False)).alias("anchor")
    named = vectors.where(usable).select(F.col(id_column).cast("long").alias("id"), F.struct(F.col(label_column).cast("long").alias("label"), whole.alias("vector"), anchor).alias("row"))
    rows = saved(named.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")

    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    fitted = matrix(sample["vector"], width)
    codebooks = [fit_codebook(fitted[:, : width // 2]), fit_codebook(fitted[:, width // 2 :])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = matrix(batch.column(2), width)
            cells = closest(own[:, : width // 2], codebooks[0]) * len(codebooks[1]) + closest(own[:, width // 2 :], codebooks[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int64))], [*batch.schema.names, "cell"])

    placed = saved(map_arrow(rows, place, "id BIGINT, label BIGINT, vector ARRAY<BIGINT>, anchor BOOLEAN, cell BIGINT"), "cells")
    # One row per cell: at most the product of the codebooks' sizes.
    plan, first, filled = [], 0, 0
    for cell, count in placed.groupBy("cell").count().orderBy("cell").collect():
        if filled and filled + count > SHARD_ROWS:
            first, filled = first + 1, 0
        parts = -(-count // SHARD_ROWS)
        plan.append((cell, first, parts))
        first, filled = first + parts - 1, filled + count if parts == 1 else SHARD_ROWS
    shards = vectors.sparkSession.createDataFrame(plan, "cell BIGINT, first INT, parts INT")
    index = placed.join(F.broadcast(shards), "cell").select("id", "label", "vector", "cell", (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int").alias("shard"))

    anchors = placed.where("anchor").select("id", "label", "vector")
    any_score = F.array(F.struct(F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    positives = saved(best_rows(index, saved(anchors.withColumn("ranges", any_score), "anchors"), codebooks, first + 1, True, take), "positives")

    near = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: F.struct((LEAST * x["score"]).alias("low"), (MOST * x["score"]).alias("high")))
    ranges = positives.groupBy(F.col("query").alias("id")).agg(near.alias("ranges"))
    negatives = best_rows(index, saved(anchors.join(ranges, "id"), "anchors"), codebooks, first + 1, False, take)
    wanted = positives.select("query", (F.col("rank") - 1).cast("long").alias("place"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(wanted, ["query", "place"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
