"""The corpus operators applied to the ``documents`` and ``pages`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.plan import fence
from gaugeline.llm import bpe, exact_dedup, katz, license_scan, line_dedup, mixing, quality_rules, secret_scan, simhash, substring_dedup, token_alignment, warc
from gaugeline.llm.text import whole, word_count
from gaugeline.session import new_work_dir, ship_package


#: The vocabulary file in ``TOKENIZER_DIR`` that ends words with a mark.
WORD_VOCABULARY = "word_bpe_49k.json"
#: The two files there whose tokens are aligned.
BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's lines, how many go because others hold them too, and a digest of the rest."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    cut = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality counts and whether the rules keep it."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    stats = docs.withColumns(quality_rules.text_statistics(F.col("text")))
    base = quality_rules.base_rules(F.col("n_words"), F.col("n_repeat_words"))
    content = quality_rules.content_rules(
        F.col("text"), F.col("n_words"), F.col("word_chars"), F.col("n_symbols"), F.col("n_dup_lines")
    )
    rules = quality_rules.cheapest_first(stats, [*base, *content])
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (base[0].rejects | base[1].rejects).alias("base_failed"),
        quality_rules.first_rejection(rules).isNull().alias("kept"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical documents, with a digest of each text."""
    docs = documents(spark, tables_dir).select("doc_id", "text", F.sha2(whole(F.col("text")), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs, carry=["text_sha256"])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, long documents being likelier."""
    docs = documents(spark, tables_dir).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mixing.mix(docs, F.col("words"), importance=F.log1p)
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of what they decode to."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    encoded = documents(spark, tables_dir).select("doc_id", tokenizer.round_trip(F.col("text")).alias("token"))
    return encoded.select(
        "doc_id",
        F.size("token.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("token.decoded", 256).alias("decoded_sha256"),
    )


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences each document names: places of the plain phrases, and labels of all signatures."""
    scanned = license_scan.scan_documents(documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "licences.*")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.score"), F.lit(0.0)).alias("score"),
    )


#: Words in a shingle and differing bits that still make near copies.
NEAR_COPY = {"shingle": 3, "distance": 3}


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(documents(spark, tables_dir), **NEAR_COPY)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages written to web archives and read back, without their payloads."""
    ship_package(spark)
    folder = new_work_dir(spark, "archives")
    pages = spark.read.parquet(os.path.join(tables_dir, "pages.parquet"))
    warc.write_archives(pages, os.path.join(folder, "warc")).write.parquet(os.path.join(folder, "written"))
    archives = spark.read.parquet(os.path.join(folder, "written"))
    return warc.read_archives(archives, os.path.join(folder, "warc"), payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability by a trigram model trained on nine tenths of them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = katz.score(docs, ~held_out, new_work_dir(spark, "language-model"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages that came before, and a digest of the rest."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    cut = substring_dedup.remove_repeated(docs, new_work_dir(spark, "passages"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document's tokens under two vocabularies match, and a digest of their groups."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_MODEL))
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned = token_alignment.align(documents(spark, tables_dir), *files, new_work_dir(spark, "aligned-tokens"), describe=digest)
    return aligned.select(
        F.col("doc_id").cast("long"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by rule, and where the rules and the learned formats find them."""
    found = secret_scan.scan_documents(documents(spark, tables_dir), new_work_dir(spark, "secrets"))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))

    def spelled(spans: Column) -> Column:
        ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["kind"].alias("kind"), s["end"].alias("end"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return fence(found).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(spelled(F.col("found")), 256).alias("base_sha256"),
        spelled(F.concat("found", "inferred")).alias("spans"),
    )
