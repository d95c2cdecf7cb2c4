"""Exact deduplication of texts that are equal up to white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepcast.llm.text import one_spaced

# Parts in which the copies of one text are first combined.
SALTS = 16


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def combine_copies(texts: DataFrame, salts: int = SALTS) -> DataFrame:
    """``digest, text, keep_id, group_size`` for each different text.

    ``texts`` has ``doc_id, text, digest``. Copies are combined within each
    task, then among the tasks that share a salt, then over all salts, so a text
    that fills a third of the table reaches each reducer as a few rows. The whole
    text is part of every grouping key: equal digests alone never merge texts.
    """
    return (
        texts.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("digest", "text")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Which documents stay when each text is kept once.

    Reads ``doc_id, text`` of ``docs``; other columns are ignored. Texts are equal
    if they are identical once each run of ASCII white space is one blank; null
    counts as empty. Returns one row per row of ``docs``: ``doc_id, keep_id`` (the
    smallest doc_id with that text), ``group_size, kept, text_sha256`` (of the
    one-spaced text). Null ids lose against any other. Rows that repeat a kept
    doc_id are all marked kept; :func:`drop_exact_duplicates` leaves one.
    """
    texts = docs.select("doc_id", one_spaced(F.col("text")).alias("text")).withColumn("digest", _digest(F.col("text")))
    # Beyond its own task a document is known by two hashes of its text, not by the text.
    check = F.xxhash64("text").alias("check")
    groups = combine_copies(texts, salts).select("digest", check, "keep_id", "group_size")
    return (
        texts.select("doc_id", "digest", check)
        .join(groups, ["digest", "check"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """``docs``, all columns, with one row for each different text: that of the smallest doc_id."""
    texts = docs.select("doc_id", one_spaced(F.col("text")).alias("text")).withColumn("digest", _digest(F.col("text")))
    # Plain columns as keys (null ids have one too), so that the join's partitions serve the last step as well.
    key = lambda name: F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))
    stay = combine_copies(texts, salts).select(key("keep_id").alias("__id"), F.col("digest").alias("__digest"))
    own = docs.withColumn("__id", key("doc_id")).withColumn("__digest", _digest(one_spaced(F.col("text"))))
    return own.join(stay, ["__id", "__digest"], "left_semi").dropDuplicates(["__id", "__digest"]).drop("__id", "__digest")
