"""Packing tokenized documents into training sequences of bounded length.

Documents stay in the order of their rows.  A sequence may end after any
document, or inside one at the end of a sentence.  Dynamic programming picks
the ends that cost least: one for each token of padding, plus a penalty for
each document that is cut.  The cheapest earlier end within reach comes from a
queue with ascending costs, so the work grows linearly with the text.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.encoding import Encoder, default_tokenizer, encoder
from tributary.llm.tables import in_slices, map_arrow, read_table

MAX_TOKENS = 2048
SENTENCE_CUT = 8
FORCED_CUT = 64
# Tokens packed together; only the last, unfinished sequence goes on to the next lot.
LOT = 400_000
SENTENCE_ENDS = (".", "!", "?", "\n")


def best_ends(ends: list[int], penalties: list[int], longest: int) -> list[int]:
    """The cheapest ends of sequences, the last of ``ends`` included.

    ``ends`` ascend and lie at most ``longest`` apart.  A sequence from end a
    to end b costs ``longest - (b - a)`` plus the penalty of b.
    """
    total, back = [0], [0]
    places = [0, *ends]
    queue: deque[int] = deque([0])
    for j in range(1, len(places)):
        while places[j] - places[queue[0]] > longest:
            queue.popleft()
        i = queue[0]
        total.append(total[i] + places[i] - places[j] + longest + penalties[j - 1])
        back.append(i)
        value = total[j] + places[j]
        while queue and total[queue[-1]] + places[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    chosen, j = [], len(ends)
    while j:
        chosen.append(places[j])
        j = back[j]
    return chosen[::-1]


def possible_ends(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray, longest: int) -> tuple[list[int], list[int]]:
    """Where a sequence may end, and what ending there costs."""
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    places = np.union1d(sentences, document_ends)
    gaps = np.diff(places, prepend=0)
    forced = [np.arange(end - gap + longest, end, longest) for end, gap in zip(places[gaps > longest], gaps[gaps > longest], strict=True)]
    places = np.union1d(places, np.concatenate([np.zeros(0, np.int64), *forced]))
    penalties = np.full(len(places), FORCED_CUT)
    penalties[np.isin(places, sentences)] = SENTENCE_CUT
    penalties[np.isin(places, document_ends)] = 0
    return places.tolist(), penalties.tolist()


def sentence_ending_tokens(encoder: Encoder) -> np.ndarray:
    """For each token id, whether its text ends a sentence or a line."""
    texts = encoder.tokenizer.decode_batch([[i] for i in range(encoder.tokenizer.get_vocab_size())], skip_special_tokens=False)
    return np.array([text.endswith(SENTENCE_ENDS) for text in texts])


class _Pieces:
    """Packs the documents of one task, lot after lot."""

    def __init__(self, task: int, ends_sentence: np.ndarray, longest: int) -> None:
        self.sequence = task << 33
        self.ends_sentence, self.longest = ends_sentence, longest
        self.documents: list[tuple[object, int, int, np.ndarray]] = []  # key, start, tokens in all, ids left
        self.waiting = 0

    def add(self, key: object, ids: np.ndarray) -> None:
        self.documents.append((key, 0, len(ids), ids))
        self.waiting += len(ids)

    def pack(self, last: bool) -> list[tuple]:
        """The pieces of all finished sequences; ``last``: of all sequences."""
        if not self.documents:
            return []
        sizes = np.array([len(x[3]) for x in self.documents])
        ids = np.concatenate([x[3] for x in self.documents])
        ends = best_ends(*possible_ends(ids, np.cumsum(sizes), self.ends_sentence, self.longest), self.longest)
        if not last:
            ends.pop()
        pieces, left = [], deque(self.documents)
        for begin, end in pairwise([0, *ends]):
            offset = 0
            while offset < end - begin:
                key, start, total, rest = left.popleft()
                taken = min(len(rest), end - begin - offset)
                pieces.append((key, start, taken, total, self.sequence, offset, rest[:taken].tobytes()))
                if taken < len(rest):
                    left.appendleft((key, start + taken, total, rest[taken:]))
                offset += taken
            self.sequence += 1
        self.documents = list(left)
        self.waiting = sum(len(x[3]) for x in left)
        return pieces


def pack(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int = MAX_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack ``docs`` into sequences of at most ``max_tokens`` tokens.

    Each document is its token ids and then ``end_id``.  Returns one row per
    piece: the document's id, ``start`` (its ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``ids``
    (little-endian unsigned 32-bit).  The pieces of a sequence follow each
    other from offset 0 without gaps.

    Each input partition is packed by itself, in the order of its rows, which
    leaves at most one short sequence per partition.  An empty or null text is
    its end id alone.  Repeated rows and null ids are packed like any others;
    other columns are ignored.
    """
    kind = docs.schema[id_column].dataType
    columns = "start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, `offset` BIGINT, ids BINARY"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        tail = np.array([end_id], dtype="<u4")
        packed = _Pieces(TaskContext.get().partitionId(), sentence_ending_tokens(own), max_tokens)
        key_type = None

        def rows(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            for first in range(0, len(pieces), 5000):
                key, start, length, total, sequence, offset, ids = zip(*pieces[first : first + 5000], strict=True)
                numbers = [pa.array(x, pa.int64()) for x in (start, length, total, sequence, offset)]
                yield pa.RecordBatch.from_arrays([pa.array(key, key_type), *numbers, pa.array(ids, pa.binary())], [id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for part in in_slices(batches, 1):
            key_type = part.column(0).type
            texts = [text or "" for text in part.column(1).to_pylist()]
            for key, ids in zip(part.column(0).to_pylist(), own.encode(texts), strict=True):
                packed.add(key, np.concatenate([np.frombuffer(ids, dtype="<u4"), tail]))
                if packed.waiting > LOT:
                    yield from rows(packed.pack(last=False))
        yield from rows(packed.pack(last=True))

    return map_arrow(docs.select(id_column, text_column), run, f"`{id_column}` {kind.simpleString()}, {columns}")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, with a checksum per piece."""
    pieces = pack(read_table(spark, tables_dir, "documents"), default_tokenizer(), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
