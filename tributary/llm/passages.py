"""Passages that repeat across documents, also with small edits.

Runs of six words, thinned to the least hash in each window, are the seeds.
Each seed of a document, and each run of four seeds, is matched with its own
first occurrence in the corpus, so a passage is found even if its parts stand
in earlier documents.  Matches with one other document are chained in order: a
Fenwick tree finds the best earlier match, at a cost for the words skipped in
between.  The words of the two texts are then aligned along each chain and
beyond its ends, and the chain is split into the parts that are similar enough.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.hashing import run_hashes, shingles, signed, text_bytes, word_spans
from tributary.llm.tables import map_texts, read_table, saved

SEED_WORDS = 6
# Two texts that share 13 words in a row share a seed; with 40 they share a run of seeds.
WINDOW = 8
SEED_RUN = 4
SKIP_COST = 0.1
MIN_WORDS = 40
MIN_SIMILARITY = 0.8
# An alignment looks this many words ahead for equal ones, and ends when it has
# skipped so many more than its equal words make up for.
LOOK_AHEAD = 8
MAX_DROP = 10
# Pairs with up to this many matches are first compared near the matches only.
# Those that can't have a passage are left out.
FEW_MATCHES = 3
NEARBY = 500


def thinned(hashes: np.ndarray, window: int) -> np.ndarray:
    """The places of the hashes that are least in some window."""
    if len(hashes) <= window:
        return np.flatnonzero(hashes == hashes.min()) if len(hashes) else np.zeros(0, np.int64)
    count = len(hashes) - window + 1
    least = hashes[:count].copy()
    for i in range(1, window):
        np.minimum(least, hashes[i : i + count], out=least)
    highest = np.zeros(len(hashes), dtype=hashes.dtype)
    for i in range(window):
        np.maximum(highest[i : i + count], least, out=highest[i : i + count])
    return np.flatnonzero(highest == hashes)


class BestSoFar:
    """A Fenwick tree for the highest value at or below a place."""

    def __init__(self, size: int) -> None:
        self.values: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.values):
            self.values[place] = max(self.values[place], value)
            place += place & -place

    def best(self, places: int) -> tuple[float, int]:
        """The highest value among the first ``places`` places."""
        found = (float("-inf"), -1)
        while places:
            found = max(found, self.values[places])
            places -= places & -places
        return found


def split_words(text: str) -> list[bytes]:
    """The words of a text, with A-Z in lower case: bytes know no other letters and spaces."""
    return text.encode().lower().split()


@lru_cache(maxsize=32)
def words_of(text: str) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The character at which each word of a text starts and ends, and the words.

    The pairs of a document follow each other, so its words are kept for a while.
    """
    data, rows = text_bytes(pa.array([text]))
    starts, ends, _ = word_spans(data, rows)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return characters[starts], characters[ends], split_words(text)


def word_numbers(starts: np.ndarray, places: list[int]) -> np.ndarray:
    """Which word starts at each place; -1 where none does."""
    at = np.searchsorted(starts, places)
    return np.where(starts[np.minimum(at, len(starts) - 1)] == places, at, -1) if len(starts) else np.full(len(places), -1)


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split matches (place here, place there) into chains that ascend in both.

    A match adds up to ``SEED_WORDS`` words; each skipped word costs
    ``SKIP_COST``.  Chains are taken from the best one down.
    """
    matches = sorted(set(matches))
    rank = {there: i for i, there in enumerate(sorted({there for _, there in matches}))}
    tree, scores, back = BestSoFar(len(rank)), [], []
    waiting: list[int] = []
    for i, (here, there) in enumerate(matches):
        while waiting and matches[waiting[0]][0] < here:
            j = waiting.pop(0)
            tree.put(rank[matches[j][1]], (scores[j] + SKIP_COST * sum(matches[j]), j))
        value, j = tree.best(rank[there])
        value -= SKIP_COST * (here + there)
        scores.append(max(value, 0.0) + SEED_WORDS * (1 if value <= 0 else min(here - matches[j][0], there - matches[j][1], SEED_WORDS) / SEED_WORDS))
        back.append(j if value > 0 else -1)
        waiting.append(i)
    used, out = set(), []
    for i in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = back[i]
        if chain:
            out.append(chain[::-1])
    return out


def next_equal(a: list[bytes], i: int, b: list[bytes], j: int) -> tuple[int, int] | None:
    """The nearest places after i and j from which the words are equal again."""
    if set(a[i : i + LOOK_AHEAD + 1]).isdisjoint(b[j : j + LOOK_AHEAD + 1]):
        return None
    for far in range(1, LOOK_AHEAD + 1):
        if i + far < len(a) and j + far < len(b) and a[i + far] == b[j + far]:
            return i + far, j + far
        for near in range(far):
            for x, y in ((i + far, j + near), (i + near, j + far)):
                if x + 1 < len(a) and y + 1 < len(b) and a[x] == b[y] and a[x + 1] == b[y + 1]:
                    return x, y
    return None


def grow(a: list[bytes], i: int, b: list[bytes], j: int, end_a: int | None = None, end_b: int | None = None) -> list[tuple[int, int, int]]:
    """Runs of equal words (place in a, place in b, length) from i and j on.

    They end before ``end_a`` and ``end_b``, or where the texts part.
    """
    end_a, end_b = len(a) if end_a is None else end_a, len(b) if end_b is None else end_b
    runs, drop = [], 0.0
    while i < end_a and j < end_b:
        x, y = i, j
        while i < end_a and j < end_b and a[i] == b[j]:
            i, j = i + 1, j + 1
        if i > x:
            runs.append((x, y, i - x))
            drop = max(0.0, drop - (i - x) * (1 / MIN_SIMILARITY - 1))
        found = next_equal(a, i, b, j) if i < end_a and j < end_b else None
        if found is None:
            break
        drop += max(found[0] - i, found[1] - j)
        if drop > MAX_DROP:
            break
        i, j = found
    return runs


def grow_back(a: list[bytes], i: int, b: list[bytes], j: int, start_a: int = 0, start_b: int = 0) -> list[tuple[int, int, int]]:
    """The same before i and j, in ascending order, and not before the starts."""
    reach = 64
    while True:
        x, y = a[max(i - reach, start_a) : i][::-1], b[max(j - reach, start_b) : j][::-1]
        runs = grow(x, 0, y, 0)
        at_edge = runs and (runs[-1][0] + runs[-1][2] + 2 * MAX_DROP > len(x) or runs[-1][1] + runs[-1][2] + 2 * MAX_DROP > len(y))
        if reach >= max(i - start_a, j - start_b) or not at_edge:
            return [(i - x - n, j - y - n, n) for x, y, n in reversed(runs)]
        reach *= 4


def aligned(a: list[bytes], b: list[bytes], chain: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Runs of equal words along a chain and beyond its ends, in ascending order."""
    runs = grow_back(a, chain[0][0], b, chain[0][1])
    i, j = chain[0]
    for x, y in [*chain[1:], (len(a), len(b))]:
        if x < i or y < j:
            continue  # within a run that is already there
        found = grow(a, i, b, j, x, y)
        end_a, end_b = (found[-1][0] + found[-1][2], found[-1][1] + found[-1][2]) if found else (i, j)
        if x < len(a) and y < len(b) and end_a < x and end_b < y:
            found += grow_back(a, x, b, y, end_a, end_b)
        for run in found:
            if runs and (runs[-1][0] + runs[-1][2], runs[-1][1] + runs[-1][2]) == run[:2]:
                run = (*runs[-1][:2], runs.pop()[2] + run[2])
            runs.append(run)
        i, j = x, y
    return runs


def similar_parts(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """The longest parts of an alignment that meet the limits, without overlap.

    Each is (start, end, start there, end there, equal words).  Runs at an end
    that lower the similarity are left out, if enough words remain.
    """
    out, waiting = [], [runs]
    while waiting:
        runs = waiting.pop()
        if sum(n for *_, n in runs) < MIN_WORDS:
            continue
        a, b, n = np.array(runs).T
        equal = np.concatenate([[0], np.cumsum(n)])
        best, first, last = 0, 0, 0
        for i in range(len(runs)):
            if equal[-1] - equal[i] <= max(best, MIN_WORDS - 1):
                break
            count = equal[i + 1 :] - equal[i]
            fits = np.flatnonzero((count >= MIN_WORDS) & (count >= MIN_SIMILARITY * np.maximum((a + n)[i:] - a[i], (b + n)[i:] - b[i])))
            if len(fits) and count[fits[-1]] > best:
                best, first, last = count[fits[-1]], i, i + fits[-1]
        if not best:
            continue
        waiting += [runs[:first], runs[last + 1 :]]
        # What each run and the words skipped before it add to the similarity.
        gaps = np.maximum(a[first + 1 : last + 1] - (a + n)[first:last], b[first + 1 : last + 1] - (b + n)[first:last])
        for ends in (True, False):
            lengths, skipped = (n[first : last + 1][::-1], gaps[::-1]) if ends else (n[first : last + 1], gaps)
            gain = np.cumsum((1 - MIN_SIMILARITY) * lengths[:-1] - MIN_SIMILARITY * skipped)
            left = lengths.sum() - np.cumsum(lengths[:-1])
            gain = np.where(left >= MIN_WORDS, gain, 0)
            if len(gain) and gain.min() < 0:
                cut = int(gain.argmin()) + 1
                first, last = (first, last - cut) if ends else (first + cut, last)
                gaps = gaps[: len(gaps) - cut] if ends else gaps[cut:]
        out.append((int(a[first]), int(a[last] + n[last]), int(b[first]), int(b[last] + n[last]), int(n[first : last + 1].sum())))
    return out


def without(runs: list[tuple[int, int, int]], reported: list[tuple[int, int]]) -> list[list[tuple[int, int, int]]]:
    """What is left of an alignment beside the passages reported already."""
    parts = [runs]
    for start, end in reported:
        before = [[(a, b, min(n, start - a)) for a, b, n in part if a < start] for part in parts]
        after = [[(max(a, end), b + max(end - a, 0), n - max(end - a, 0)) for a, b, n in part if a + n > end] for part in parts]
        parts = [part for part in before + after if part]
    return parts


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every passage of a document that an earlier one has too.

    Earlier means a lower id.  Returns the id, ``start`` and ``end``; the
    ``source_id`` with ``source_start`` and ``source_end``; ``words``, the
    number of equal words, and ``similarity``, their share of the longer
    side.  Positions count characters, and A-Z counts as lower case.

    Passages have at least 40 equal words and a similarity of 0.8.  A passage
    in many documents is reported once for each but the first.  Rows with
    equal ids are one document with several texts, not compared with each
    other.  Null ids, null and empty texts have no passages; other columns are
    ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def find_seeds(part: pa.RecordBatch) -> pa.RecordBatch:
        data, text_starts = text_bytes(part.column(1))
        starts, ends, rows = word_spans(data, text_starts)
        found, offsets = shingles(run_hashes(data, starts, ends, True), rows, SEED_WORDS)
        at = thinned(found, WINDOW)
        row = np.searchsorted(offsets, at, side="right") - 1
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        place = characters[starts[at - offsets[row] + rows[row]]] - characters[text_starts[row]]
        # Runs of seeds begin at every seed but the last ones of a text.
        longer = np.flatnonzero(row[SEED_RUN - 1 :] == row[: len(row) - SEED_RUN + 1]) if len(row) >= SEED_RUN else np.zeros(0, np.int64)
        run = shingles(found[at], np.array([0, len(at)]), SEED_RUN)[0][longer]
        row, place = np.concatenate([row, row[longer]]), np.concatenate([place, place[longer]])
        return pa.RecordBatch.from_arrays([pa.array(signed(np.concatenate([found[at], run]))), part.column(0).take(pa.array(row)), pa.array(place.astype(np.int32))], ["seed", "id", "place"])

    seeds = map_texts(texts, find_seeds, f"seed BIGINT, id {kind}, place INT")
    first = F.first(F.struct("id", "place")).over(Window.partitionBy("seed").orderBy("id", "place"))
    matches = seeds.withColumn("first", first).where("id != first.id")
    # A document has up to two matches per seed, so these lists are no longer than its text.
    pairs = matches.groupBy("id", F.col("first.id").alias("source_id")).agg(F.collect_set(F.struct("place", F.col("first.place").alias("there"))).alias("matches"))
    pairs = saved(pairs, "seed_matches")

    here, there = (texts.dropDuplicates(["id"]).select(F.col("id").alias(key), F.col("text").alias(name)) for key, name in (("id", "text"), ("source_id", "source_text")))

    def nearby(text: str, place: str) -> Column:
        start = F.greatest(F.col(place) - NEARBY, F.lit(0))
        return F.struct((F.col(place) - start).alias("place"), F.substring(F.col(text), start + 1, F.lit(2 * NEARBY)).alias("text"))

    def equal_nearby(part: pa.RecordBatch) -> pa.RecordBatch:
        """How many words are equal around a match.

        An alignment that may go on beyond the text nearby counts as long enough."""
        counts = []
        for x, y in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
            count = 0
            for ahead in (True, False):
                a, b = (split_words(z["text"][z["place"] :] if ahead else z["text"][: z["place"]])[:: 1 if ahead else -1] for z in (x, y))
                runs = grow(a, 0, b, 0)
                count += sum(n for *_, n in runs)
                last = runs[-1] if runs else (0, 0, 0)
                for z, words, end in ((x, a, last[0] + last[2]), (y, b, last[1] + last[2])):
                    cut = len(z["text"]) == 2 * NEARBY if ahead else z["place"] == NEARBY
                    if cut and end + MAX_DROP >= len(words):
                        count = MIN_WORDS
            counts.append(count)
        return pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(counts, pa.int64())], ["id", "source_id", "equal"])

    few = pairs.where(F.size("matches") <= FEW_MATCHES).select("id", "source_id", F.explode("matches").alias("match")).select("id", "source_id", "match.*")
    few = few.join(there, "source_id").select("id", "source_id", "place", nearby("source_text", "there").alias("b"))
    few = few.join(here, "id").select("id", "source_id", nearby("text", "place").alias("a"), "b")
    # No alignment of a pair has more equal words than lie around all its matches.
    counted = map_texts(few, equal_nearby, f"id {kind}, source_id {kind}, equal BIGINT")
    chosen = counted.groupBy("id", "source_id").agg(F.sum("equal").alias("equal")).where(F.col("equal") >= MIN_WORDS).select("id", "source_id")
    pairs = pairs.where(F.size("matches") > FEW_MATCHES).union(pairs.join(chosen, ["id", "source_id"]).select(pairs.columns))
    both = pairs.join(there, "source_id").join(here, "id").select("id", "source_id", "matches", "source_text", "text")

    def align(part: pa.RecordBatch) -> pa.RecordBatch | None:
        rows, ids, sources = [], [], []
        for i, (found, source, text) in enumerate(zip(*(part.column(k).to_pylist() for k in (2, 3, 4)), strict=True)):
            if text is None or source is None:
                continue
            (starts, ends, a), (source_starts, source_ends, b) = words_of(text), words_of(source)
            numbers = zip(word_numbers(starts, [x["place"] for x in found]).tolist(), word_numbers(source_starts, [x["there"] for x in found]).tolist(), strict=True)
            reported: list[tuple[int, int]] = []
            covered: set[tuple[int, int]] = set()
            for chain in chains([(x, y) for x, y in numbers if x >= 0 and y >= 0]):
                if all((x - y, x // MIN_WORDS) in covered for x, y in chain):
                    continue  # an earlier alignment grew over all of it
                runs = aligned(a, b, chain)
                covered.update((x - y, k) for x, y, n in runs for k in range(x // MIN_WORDS, (x + n - 1) // MIN_WORDS + 1))
                for part_runs in without(runs, reported):
                    for start, end, source_start, source_end, equal in similar_parts(part_runs):
                        reported.append((start, end))
                        rows.append((starts[start], ends[end - 1], source_starts[source_start], source_ends[source_end - 1], equal, equal / max(end - start, source_end - source_start)))
                        ids.append(i)
        if not rows:
            return None
        numbers = [pa.array(x, pa.int64()) for x in list(zip(*rows, strict=True))[:5]]
        own = part.take(pa.array(ids))
        return pa.RecordBatch.from_arrays([own.column(0), *numbers[:2], own.column(1), *numbers[2:], pa.array([x[5] for x in rows])], [id_column, "start", "end", "source_id", "source_start", "source_end", "words", "similarity"])

    return map_texts(both, align, f"`{id_column}` {kind}, start BIGINT, `end` BIGINT, source_id {kind}, source_start BIGINT, source_end BIGINT, words BIGINT, similarity DOUBLE")


def find_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages that documents share with earlier ones."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
