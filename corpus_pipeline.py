"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  It works
on everything that the stage before kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import line_dedup, mixing, ngram_join, packing, quality
from tributary.llm.encoding import default_tokenizer
from tributary.llm.tables import read_table, saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with its texts from column ``text``, and their lengths."""
    changed = docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the rules reject, and common lines from the others."""
    return _with_text(quality.apply_rules(docs).where("kept"), "clean_text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of similar lines, and the documents that have text left."""
    deduped = line_dedup.dedupe_lines(docs)
    return _with_text(deduped.where(F.trim(F.translate("text", "\t\n\x0b\x0c\r", "")) != ""), "text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = ngram_join.similar_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in a mix of their sources."""
    return mixing.in_mixed_order(mixing.mix(docs)).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences, in the order in which they were laid out."""
    try:
        placed = docs.select("*", F.regexp_extract("_metadata.file_path", r"part-(\d+)", 1).cast("long").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:  # rows that don't come from files have no order of their own
        return packing.pack(docs, default_tokenizer(), end_id=1)
    ordered = placed.repartitionByRange("file", "row").sortWithinPartitions("file", "row")
    return packing.pack(ordered, default_tokenizer(), end_id=1)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
