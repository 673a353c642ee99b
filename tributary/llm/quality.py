"""Quality rules: text statistics, and lines that many documents of a host share.

All of it runs as Spark SQL expressions.  Menus, notices and other page
furniture repeat across a host's documents.  A normalised line found in more
of them than a limit is removed.  A document that loses most of its words that
way, or fails a rule on its own text, is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.tables import read_table, set_apart

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A line is common in a host when more documents than both limits carry it.
MIN_LINE_DOCUMENTS = 10
MAX_LINE_SHARE = 0.002
MIN_SHARE_LEFT = 0.3


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def line_key(line: Column) -> Column:
    """The same value for lines that differ only in case and spacing."""
    return F.xxhash64(F.translate(F.lower(line), SPACE_CHARACTERS, ""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows found twice or more.

    Sorting the windows' hashes brings equal ones together.  The positions of
    those, again in order, cover up to a window's width each.
    """

    def places(ordered: Column) -> Column:
        def repeats(item: Column, i: Column) -> Column:
            beside = [F.coalesce(F.get(ordered, i + step)["value"] == item["value"], F.lit(False)) for step in (-1, 1)]
            return beside[0] | beside[1]

        return F.array_sort(F.transform(F.filter(ordered, repeats), lambda item: item["at"]))

    def covered(at: Column) -> Column:
        widths = F.transform(at, lambda place, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - place, F.lit(WINDOW))))
        return F.aggregate(widths, F.lit(0).cast("long"), lambda total, width: total + width)

    ordered = F.sort_array(F.transform(windows, lambda value, i: F.struct(value.alias("value"), i.alias("at"))))
    return let(let(ordered, places), covered)


def repetition(words: Column) -> Column:
    """The number of words, and how many of them lie in repeated windows."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - WINDOW + 1)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    repeated = let(windows, lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), repeated_words(found)).otherwise(0))
    return F.struct(F.size(words).cast("long").alias("words"), repeated.cast("long").alias("repeated"))


def with_statistics(docs: DataFrame, text_column: str) -> DataFrame:
    """``docs`` with word, symbol, line and repetition counts of each text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACE_CHARACTERS, "") != "")
    counted = docs.withColumn("_counts", let(F.transform(words_of(text), lambda word: F.xxhash64(word)), repetition))
    return counted.select(
        *[F.col(f"`{name}`") for name in docs.columns],
        F.col("_counts.words").alias("n_words"),
        F.length(F.translate(text, SPACE_CHARACTERS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.col("_counts.repeated").alias("n_repeat_words"),
        lines.alias("_lines"),
    )


def common_lines(docs: DataFrame, host_column: str = "source", id_column: str = "doc_id", text_column: str = "text", min_documents: int = MIN_LINE_DOCUMENTS, max_share: float = MAX_LINE_SHARE) -> DataFrame:
    """The lines that too many documents of a host carry: ``host``, ``line``
    (its key) and ``keeper``, the lowest id among those documents.

    Documents with equal texts count once, so copies don't make a line common.
    """
    host = F.coalesce(F.col(host_column).cast("string"), F.lit(""))
    rows = docs.select(host.alias("host"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("content"), F.col(text_column).alias("text"))
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda line: F.translate(line, SPACE_CHARACTERS, "") != ""), line_key))
    carried = rows.select("host", "id", "content", F.explode(lines).alias("line"))
    found = carried.groupBy("host", "line").agg(F.countDistinct("content").alias("documents"), F.min("id").alias("keeper")).where(F.col("documents") > min_documents)
    sizes = rows.groupBy("host").agg(F.count("*").alias("size"))
    return found.join(sizes, "host").where(F.col("documents") > max_share * F.col("size")).select("host", "line", "keeper")


def apply_rules(docs: DataFrame, host_column: str = "source", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with its statistics, ``clean_text``, ``base_failed`` and ``kept``.

    ``clean_text`` lacks the host's common lines, except in the document with
    the lowest id that carries them, so no content vanishes.  ``kept`` is
    false if ``base_failed``, or if less than three tenths of the text's
    characters are left.  A null text counts as empty and is not kept; a null host
    counts as an empty one.  Repeated rows are judged alike.  Columns of
    ``docs`` with the added names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept"]
    docs = docs.drop(*added)
    given = docs.columns
    docs, (host_column, id_column, text_column) = set_apart(docs, host_column, id_column, text_column)
    names = [F.col(f"`{name}`") for name in docs.columns]
    common = common_lines(docs, host_column, id_column, text_column)

    host = F.coalesce(F.col(host_column).cast("string"), F.lit(""))
    carried = docs.select(host.alias("host"), F.col(id_column).alias("_id"), F.explode(F.array_distinct(F.transform(F.split(text_column, "\n"), line_key))).alias("line"))
    lost = carried.join(common, ["host", "line"]).where(~F.col("_id").eqNullSafe(F.col("keeper"))).groupBy("_id").agg(F.collect_set("line").alias("_lost"))

    counted = with_statistics(docs, text_column).withColumn("_keyed", F.transform("_lines", lambda line: F.struct(line_key(line).alias("key"), F.length(F.translate(line, SPACE_CHARACTERS, "")).alias("size")))).drop("_lines")
    judged = counted.join(lost, F.col(id_column).eqNullSafe(F.col("_id")), "left")
    gone = F.aggregate(F.filter("_keyed", lambda line: F.array_contains("_lost", line["key"])), F.lit(0), lambda total, line: total + line["size"])
    left = F.when(F.col("_lost").isNull(), F.col("word_chars")).otherwise(F.col("word_chars") - gone)
    rest = F.array_join(F.filter(F.split(text_column, "\n"), lambda line: ~F.array_contains("_lost", line_key(line))), "\n")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.select(
        *names, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.when(F.col("_lost").isNull(), F.col(text_column)).otherwise(rest).alias("clean_text"),
        failed.alias("base_failed"),
        (~failed & (left >= MIN_SHARE_LEFT * F.col("word_chars"))).alias("kept"),
    ).toDF(*given, *added)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics and the verdict of the quality rules for every document."""
    judged = apply_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
