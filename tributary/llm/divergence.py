"""How far the sources of a language differ in the words they use.

Each document becomes an exact sparse vector of term counts, as a count
vectorizer makes it: with every term that enough documents of the language
hold, however many these are.  The vocabulary is a table, so nothing has to
hold it whole.  Vectors are summed by source.  Pairs of sources are then
compared on the terms that they hold; all other terms have one value per pair
and are only counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.hashing import run_hashes, text_bytes, word_spans
from tributary.llm.tables import map_arrow, map_texts, read_table, saved

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SHARES = 1_000_000_000
PAIRS_AT_ONCE = 1_000_000
# Terms are runs of ASCII letters and characters beyond ASCII; all else is space.
TERM_BYTES = np.array([b if b >= 0x80 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], dtype=np.uint8)

# The same audit over a table ``documents``, with every term of every pair written out.
SOURCE_DIVERGENCE_SQL = r"""
WITH words AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3),
sources AS (SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
counted AS (
  SELECT s.lang, s.source, k.term, count(w.doc_id) AS n
  FROM sources s JOIN kept k ON k.lang = s.lang
  LEFT JOIN words w ON w.lang = s.lang AND w.source = s.source AND w.term = k.term
  GROUP BY ALL),
shares AS (
  SELECT *, 1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER w + count(*) OVER w)::HUGEINT AS p
  FROM counted WINDOW w AS (PARTITION BY lang, source)),
whole AS (SELECT lang, term, sum(n)::HUGEINT AS n FROM counted GROUP BY ALL),
whole_shares AS (
  SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 1)) // (sum(n) OVER w + count(*) OVER w)::HUGEINT AS q
  FROM whole WINDOW w AS (PARTITION BY lang)),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce((
    SELECT sum((x.p - y.p) * (x.p - y.p) // y.p) FROM shares x JOIN shares y USING (lang, term)
    WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source),
terms AS (
  SELECT lang, source, term AS item, ((p - q) * (p - q) // q)::BIGINT AS value
  FROM shares JOIN whole_shares USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (
  SELECT lang, source, part, item, value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
  FROM (SELECT lang, source, 'pair' AS part, item, value FROM pairs UNION ALL SELECT lang, source, 'term', item, value FROM terms))
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 200
"""


def runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The pieces ``data[start:end]`` as strings."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


def count_terms(part: pa.RecordBatch) -> pa.RecordBatch:
    """Sums of the document vectors of some rows (``lang``, ``source``, ``text``) by source.

    ``n`` counts a term's occurrences and ``documents`` the vectors that hold it.
    """
    codes: dict[tuple[str, str], int] = {}
    group = np.array([codes.setdefault(own, len(codes)) for own in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)])
    data, offsets = text_bytes(part.column(2))
    data = TERM_BYTES[data]
    starts, ends, by_row = word_spans(data, offsets)
    hashes = run_hashes(data, starts, ends, False)
    row = np.repeat(np.arange(part.num_rows), np.diff(by_row))
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(group[row[order]], kind="stable")]
    hashes, row = hashes[order], row[order]
    # Sorted by source, term and document: a vector's entry begins where one of them changes.
    new_term = np.ones(len(order), dtype=bool)
    new_term[1:] = (hashes[1:] != hashes[:-1]) | (group[row[1:]] != group[row[:-1]])
    new_entry = new_term.copy()
    new_entry[1:] |= row[1:] != row[:-1]
    first = np.flatnonzero(new_term)
    n = np.diff(np.append(first, len(order)))
    documents = np.add.reduceat(new_entry, first, dtype=np.int64) if len(first) else n
    langs, sources = (pa.array([own[i] for own in codes], pa.string()).take(pa.array(group[row[first]])) for i in (0, 1))
    terms = runs(data, starts[order[first]], ends[order[first]])
    return pa.RecordBatch.from_arrays([langs, sources, terms, pa.array(n), pa.array(documents)], ["lang", "source", "term", "n", "documents"])


def share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share of all terms, in whole billionths and at least 1."""
    return F.expr(f"1 + (CAST({SHARES} AS DECIMAL(10, 0)) * ({n} + 1)) div greatest({total} + {terms}, 1)")


def gap(p: str, q: str) -> str:
    """How far share ``p`` is from share ``q``, as SQL."""
    return f"((({p}) - ({q})) * (({p}) - ({q})) div ({q}))"


def compare_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share add to the gap between them.

    Each row lists the sources that hold a term, with its share ``p`` and the
    share ``none`` of a term that the source doesn't hold.
    """

    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // q

    for batch in batches:
        lists = batch.column(0)
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        source, p, none = (x.to_numpy() for x in lists.flatten().flatten())
        own, code = np.unique(source, return_inverse=True)
        partners = np.repeat(sizes, sizes).astype(np.int64)
        begins = np.repeat(np.cumsum(sizes) - sizes, sizes)
        ends = np.cumsum(partners)
        start = 0
        while start < len(p):
            done = ends[start] - partners[start]
            end = max(int(np.searchsorted(ends, done + PAIRS_AT_ONCE, side="right")), start + 1)
            part = partners[start:end]
            a = np.repeat(np.arange(start, end), part)
            b = np.arange(len(a)) - np.repeat(np.cumsum(part) - part - begins[start:end], part)
            a, b = a[a != b], b[a != b]
            values = apart(p[a], p[b]) - apart(p[a], none[b]) - apart(none[a], p[b]) + apart(none[a], none[b])
            pairs, place = np.unique(code[a] * len(own) + code[b], return_inverse=True)
            sums = np.zeros(len(pairs), dtype=np.int64)
            np.add.at(sums, place, values)
            columns = own[pairs // len(own)], own[pairs % len(own)], sums
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b", "value"])
            start = end


def compare_sources(groups: DataFrame, held: DataFrame) -> DataFrame:
    """The gap of every two sources of a language, over all its terms: ``a``, ``b`` and ``value``.

    ``groups`` has ``lang``, ``id``, ``terms`` and ``none``, the share of a
    term that the source doesn't hold.  ``held`` has ``term_id``, ``lang``,
    ``id``, ``p`` and ``none``.
    """
    a, b = (groups.select("lang", F.col("id").alias(x), F.col("none").alias(f"{x}_none"), "terms") for x in "ab")
    unheld = gap("a_none", "b_none")
    parts = [a.join(b.drop("terms"), "lang").where("a != b").select("a", "b", F.expr(f"terms * {unheld}").alias("value"))]
    # A term that only one of the two holds: its gap depends on its share alone.
    shares = held.groupBy("lang", "id", "none", "p").agg(F.count("*").alias("times"))
    for own, other, found in (("a", "b", gap("p", "b_none")), ("b", "a", gap("a_none", "p"))):
        known = shares.select("lang", F.col("id").alias(own), F.col("none").alias(f"{own}_none"), "p", "times")
        rest = groups.select("lang", F.col("id").alias(other), F.col("none").alias(f"{other}_none"))
        parts.append(known.join(rest, "lang").where("a != b").select("a", "b", F.expr(f"times * ({found} - {unheld})")))
    holders = held.groupBy("term_id").agg(F.collect_list(F.struct("id", "p", "none")).alias("holders"))
    parts.append(map_arrow(holders.select("holders"), compare_shared, "a BIGINT, b BIGINT, value BIGINT"))
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3]).groupBy("a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source", min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source of a language apart, and from which other sources.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in
    lower case.  A term counts if ``min_documents`` documents of the language
    hold it.  Rows with ``part`` 'pair' give a source's gap to each other
    source of its language.  Rows with ``part`` 'term' give the ``top_terms``
    terms that a source uses more than its language does.  ``rank`` counts
    from 1 by falling ``value``, then by ``item``.

    Nulls count as empty text.  A source without terms is still compared, and
    where a language has no terms all gaps are 0.  Each row of ``docs`` is a
    document, repeated rows too.  Other columns are ignored.
    """
    named = [F.coalesce(F.col(column).cast("string"), F.lit("")).alias(name) for column, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))]
    texts = docs.select(named)
    counted = map_texts(texts, count_terms, "lang STRING, source STRING, term STRING, n BIGINT, documents BIGINT")
    sums = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    terms = sums.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("held"))
    kept = saved(terms.where(F.col("documents") >= min_documents).select(F.monotonically_increasing_id().alias("term_id"), "lang", "term", "lang_n", "held"), "kept_terms")

    held = kept.select("term_id", "lang", "term", "lang_n", F.inline("held"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    whole = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = texts.select("lang", "source").distinct().join(whole, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0, ["terms", "lang_total", "total"])
    groups = saved(groups.select(F.monotonically_increasing_id().alias("id"), "*", share("0", "total", "terms").alias("none")), "sources")
    shares = held.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms")).withColumn("q", share("lang_n", "lang_total", "terms"))
    shares = saved(shares.select("term_id", "lang", "source", "id", "none", "term", "p", "q"), "term_shares")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    a, b = groups.select("lang", "source", F.col("id").alias("a")), groups.select(F.col("source").alias("item"), F.col("id").alias("b"))
    pairs = compare_sources(groups, shares).join(a, "a").join(b, "b").select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    more = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(gap("p", "q")).alias("value"))
    return pairs.union(more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))


def audit_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
