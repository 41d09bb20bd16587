"""Turn raw documents into an encoded training mix.

Each stage takes the documents its predecessor kept, written as Parquet and
read again, so a lost executor never sets the run back by more than a stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import bpe, line_dedup, mixing, quality_rules, simhash
from gaugeline.llm.queries import NEAR_COPY, WORD_VOCABULARY, documents
from gaugeline.llm.text import word_count
from gaugeline.session import new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.quality_filter(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the long lines that many of them share."""
    cut = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text")}
    changed = F.col("n_dropped") > 0
    return cut.select([
        F.when(changed, new[f.name]).otherwise(F.col("row")[f.name]).cast(f.dataType).alias(f.name)
        if f.name in new else F.col("row")[f.name].alias(f.name)
        for f in docs.schema
    ])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Documents without an id stay, as nothing names them as a copy.
    """
    groups = simhash.near_duplicates(docs, **NEAR_COPY)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources; documents that it takes twice appear twice."""
    return mixing.repeated(mixing.mix(docs, word_count(F.col("text")), importance=F.log1p))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document in the mix."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    encoded = bpe.encode_documents(docs.select("doc_id", "source", "text"), tokenizer)
    return encoded.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the encoded mix."""
    folder = new_work_dir(spark, "corpus")
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
