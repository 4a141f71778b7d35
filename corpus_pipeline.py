"""Builds a training corpus from documents: each stage works on what the one before it kept.

Languages are identified, near duplicates and repeated passages removed, sources mixed to their
weights, and the result packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kursmart.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from kursmart.llm.mixture import mix_sources
from kursmart.llm.packing import pack_documents
from kursmart.llm.queries import word_tokenizer_path
from kursmart.llm.simhash_dedup import near_duplicate_groups
from kursmart.llm.substring_dedup import remove_repeated_passages
from kursmart.session import work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a known language, mixed ones included; ``lang`` becomes the one with the most words.

    Rows without an id go: the stages tell documents apart by their ids.
    """
    model = learn_languages(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    found = identify_languages(docs, model).filter(F.col("lang_pred") != UNDETERMINED)
    kept = docs.drop("lang").join(found.withColumnRenamed("lang_pred", "lang").dropDuplicates(["doc_id"]), "doc_id")
    return kept.select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    first = near_duplicate_groups(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing left go."""
    kept = remove_repeated_passages(docs).filter("n_removed > 0").select("doc_id", "kept_text").dropDuplicates(["doc_id"])
    text = F.coalesce("kept_text", "text")
    rows = docs.join(kept, "doc_id", "left").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return rows.filter("kept_text is null or kept_text != ''").select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """As many copies of each document as the mix of sources takes."""
    taken = mix_sources(docs).filter("copies > 0").select("doc_id", "copies").dropDuplicates(["doc_id"])
    copies = docs.join(taken, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return copies.select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the token ids of every piece and its place."""
    return pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
