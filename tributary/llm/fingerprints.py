"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by their counts.  For each sample, every
word draws values from gamma and uniform distributions, seeded by the word, so
all documents see the same draws.  The word with the least value wins.  Two
documents agree in a sample with a probability equal to their generalised
Jaccard similarity: the sum of the lesser weights over that of the greater.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.hashing import mix, word_hashes
from tributary.llm.tables import in_slices, map_arrow, read_table, saved

SAMPLES = 64
SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
TERMS_AT_ONCE = 20_000


def draws(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each term and sample: a gamma value, the logarithm of another, and a uniform one."""
    bits = mix(terms[:, None] ^ SEEDS)
    uniform = []
    for _ in range(3):  # two 32-bit values from each 64 bits
        uniform += [((bits >> np.uint64(shift)) & np.uint64(0xFFFFFFFF)).astype(np.float32) * np.float32(2**-32) + np.float32(1e-9) for shift in (0, 32)]
        bits = mix(bits + np.uint64(0x9E3779B97F4A7C15))
    # The sum of two exponential values has the gamma distribution of shape 2.
    return -np.log(uniform[0] * uniform[1]), np.log(-np.log(uniform[2] * uniform[3])), uniform[4]


def sample(column: pa.Array) -> np.ndarray:
    """The fingerprint of each text, as 16-bit samples; all zero without words."""
    words, rows = word_hashes(column)
    out = np.zeros((len(column), SAMPLES), dtype=np.uint16)
    texts = np.repeat(np.arange(len(column)), np.diff(rows))
    order = np.lexsort((words, texts))
    words, texts = words[order], texts[order]
    new = np.ones(len(words), dtype=bool)
    new[1:] = (words[1:] != words[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(words)))
    words, texts = words[at], texts[at]
    ends = np.searchsorted(texts, np.arange(len(column)), side="right")
    start = 0
    while start < len(words):
        row = texts[start]
        upto = ends[min(np.searchsorted(ends, start + TERMS_AT_ONCE), len(ends) - 1)]
        terms, place = np.unique(words[start:upto], return_inverse=True)
        gamma, log_c, beta = draws(terms)
        once = log_c - gamma * (1 - beta)
        value, step = once[place], np.zeros((upto - start, SAMPLES), dtype=np.int16)
        many = np.flatnonzero(counts[start:upto] > 1)
        g, b = gamma[place[many]], beta[place[many]]
        step_many = np.floor(np.log(counts[start + many].astype(np.float32))[:, None] / g + b)
        value[many] = log_c[place[many]] - g * (step_many - b) - g
        step[many] = step_many
        own = texts[start:upto]
        firsts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        least = np.minimum.reduceat(value, firsts, axis=0)
        widths = np.diff(np.append(firsts, len(own)))
        hit_term, hit_sample = np.nonzero(value == np.repeat(least, widths, axis=0))
        won = mix(words[start + hit_term] + step[hit_term, hit_sample].astype(np.int64).view(np.uint64)) >> np.uint64(48)
        out[own[hit_term], hit_sample] = np.maximum(won, 1)
        start = upto
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of samples in which two fingerprints agree."""
    return float((a == b).mean())


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half replaced by the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


COMPARED = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def compared(texts: list[str], following: list[str], prints: np.ndarray, next_prints: np.ndarray) -> list[pa.Array]:
    """What ``fingerprint`` returns on texts and the texts that follow them."""
    edited = [half_replaced(*pair) for pair in zip(texts, following, strict=True)]
    edited_prints = sample(pa.array(edited, pa.string()))
    return [
        pa.array(map(len, texts), pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        pa.array([own.tobytes().hex() for own in prints], pa.string()),
        pa.array([own.tobytes().hex() for own in edited_prints], pa.string()),
        pa.array(map(likeness, prints, edited_prints), pa.float64()),
        pa.array(map(likeness, prints, next_prints), pa.float64()),
    ]


def fingerprint(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every document, and compare it with two other texts.

    One is the next document by id, the first one following the last; the
    other is the document's own text with the last half replaced by the next
    one's start.  Returns the id and the columns in ``COMPARED``; the last two
    are the shares of samples that agree.

    A null text is empty.  Texts without words have equal fingerprints.  Null
    ids come first, and documents with equal ids follow in the order of their
    texts.  Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    types = "n_chars BIGINT, edited_sha256 STRING, fingerprint STRING, edited_fingerprint STRING, near_edited DOUBLE, near_next DOUBLE"
    columns = ["id", *COMPARED, "part", "head", "tail"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        head, ids, texts, prints, id_type = None, [], [], np.zeros((0, SAMPLES), np.uint16), None
        for part in in_slices(batches, 1, 2_000_000):
            id_type = part.column(0).type
            ids += part.column(0).to_pylist()
            texts += [text or "" for text in part.column(1).to_pylist()]
            prints = np.concatenate([prints, sample(part.column(1))])
            heads = [None] * (len(ids) - 1)
            if head is None:
                head = texts[0]
                heads[:1] = [head] if heads else []
                alone = not heads
            elif alone:
                heads[0], alone = head, False
            # The last document waits for the next one.
            numbers = [pa.array([task] * len(heads), pa.int32()), pa.array(heads, pa.string()), pa.nulls(len(heads), pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(ids[:-1], id_type), *compared(texts[:-1], texts[1:], prints[:-1], prints[1:]), *numbers], columns)
            ids, texts, prints = ids[-1:], texts[-1:], prints[-1:]
        if ids:
            ends = [pa.array([task], pa.int32()), pa.array([head if alone else None], pa.string()), pa.array(texts, pa.string())]
            nothing = [pa.nulls(1, x.type) for x in compared(texts, texts, prints, prints)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), *nothing, *ends], columns)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 1):
            texts, following = (part.column(i).to_pylist() for i in (1, 2))
            yield pa.RecordBatch.from_arrays([part.column(0), *compared(texts, following, sample(part.column(1)), sample(part.column(2)))], ["id", *COMPARED])

    ordered = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    found = saved(map_arrow(ordered, run, f"id {kind}, {types}, part INT, head STRING, tail STRING"), "fingerprints")
    # One row per partition: its last document, and the first of the next partition.
    parts = found.where("tail IS NOT NULL").select("part")
    first = parts.agg(F.min("part")).first()[0]
    turns = parts.select("part", F.coalesce(F.lead("part").over(Window.orderBy("part")), F.lit(first)).alias("next"))
    heads = found.where("head IS NOT NULL").select(F.col("part").alias("next"), "head")
    tails = found.where("tail IS NOT NULL").select("part", "id", "tail").join(turns, "part").join(heads, "next").select("id", "tail", "head")
    out = found.where("tail IS NULL").select("id", *COMPARED).union(map_arrow(tails, finish, f"id {kind}, {types}"))
    return out.withColumnRenamed("id", id_column)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to a half-replaced text and the next document."""
    return fingerprint(read_table(spark, tables_dir, "documents"))
