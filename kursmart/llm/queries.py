"""The text operators as jobs over whole tables: each takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kursmart.llm.language_id import identify_languages, learn_languages
from kursmart.llm.language_model import score_documents
from kursmart.llm.license_scan import scan_licenses
from kursmart.llm.mixture import mix_sources
from kursmart.llm.nearest import nearest_neighbours
from kursmart.llm.packing import pack_documents
from kursmart.llm.quality_rules import judge_documents
from kursmart.llm.similar_vectors import similar_vector_groups
from kursmart.llm.simhash_dedup import near_duplicate_groups
from kursmart.llm.substring_dedup import remove_repeated_passages
from kursmart.llm.web_archive import read_archives, write_archives
from kursmart.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_tokenizer_path() -> str:
    """The lower-casing word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(id_col: str, folds: int) -> Column:
    """A stable number from 0 to ``folds`` - 1 for each id, to hold documents out of training."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of them is held out of training."""
    docs = _table(spark, folder, "documents")
    model = learn_languages(docs.filter(fold("doc_id", 5) != 0).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and lists the records read back from them."""
    archives = work_dir(spark, "web-archives")
    write_archives(_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4096 tokens."""
    pieces = pack_documents(_table(spark, folder, "documents"), word_tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a tenth of them is held out of training."""
    docs = _table(spark, folder, "documents")
    scores = score_documents(docs, word_tokenizer_path(), "pmod(crc32(cast(cast(id as string) as binary)), 10) != 0")
    return scores.select(
        "doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, with its host's share of failures."""
    judged = judge_documents(_table(spark, folder, "documents"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"]
    return judged.select(*columns)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document and where the common license names stand."""
    found = scan_licenses(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 50 words that an earlier one holds."""
    kept = remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth embedding."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), "id % 20 = 0").select("query_id", "rank", "vec_id", "score")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many embeddings each one is linked to by a cosine of 0.9, and whether it is kept for its group."""
    return similar_vector_groups(_table(spark, folder, "embeddings"), cosine=0.9)
