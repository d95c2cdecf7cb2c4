"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on every document that the stage
before it kept, and returns the documents it keeps with all their columns; the
last one returns packed sequences. Between stages the documents are written as
Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepcast.llm.decontamination import contamination
from prepcast.llm.exact_dedup import drop_exact_duplicates
from prepcast.llm.jobs import DOCUMENT_END, tokenizer_file
from prepcast.llm.language import in_one_language, train_language_model
from prepcast.llm.packing import pack_documents
from prepcast.llm.simhash import near_duplicates
from prepcast.llm.tables import stored
from prepcast.sources.tables import read_table


# Letters of a SHA-256 digest in hex.
DIGEST = 64


def _row_key() -> Column:
    """Digest of the text, then ``=`` and the doc_id if there is one.

    Rows with equal keys are the same document, however often an id is missing or repeated.
    """
    text = F.sha2(F.coalesce(F.col("text"), F.lit("")), DIGEST * 4)
    return F.concat(text, F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit("")))


def _with_key_in(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose key is in ``keys`` (``left_semi``) or is not (``left_anti``), with their ``__key``."""
    return docs.withColumn("__key", _row_key()).join(keys.select(F.col("doc_id").alias("__key")), "__key", how)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not mainly in one known language: mixed, null, empty and letterless texts.

    The languages are those of the labelled documents. Without any to learn from,
    every text with a letter stays.
    """
    return in_one_language(docs, train_language_model(docs, F.lit(True)))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicates(docs.select(_row_key().alias("doc_id"), "text"))
    key = F.col("doc_id")
    own_id = F.when(F.length(key) > DIGEST, F.substr(key, F.lit(DIGEST + 2))).cast(docs.schema["doc_id"].dataType)
    first = F.min(F.struct(own_id.isNull().alias("unnamed"), own_id.alias("own_id"), key))
    kept = groups.groupBy("component_id").agg(first["doc_id"].alias("doc_id"))
    return _with_key_in(docs, kept, "left_semi").dropDuplicates(["__key"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items in at least a twentieth of their words."""
    found = contamination(docs.select(_row_key().alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return _with_key_in(docs, found.where("contaminated"), "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens, similar ones together."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode(), DOCUMENT_END)


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
