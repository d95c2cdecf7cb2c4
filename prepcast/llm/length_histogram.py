"""Exact histogram of encoded document lengths, and what each context limit keeps."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from prepcast.functions.shipping import ship_with_tasks

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Runs of white space too long for the splitting expression, which recurses on them.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def encoded_length(encoding, text: str) -> int:
    """Tokens of ``text``. A long run of white space is one piece for the encoding, but for
    its last character if more text follows."""
    n = start = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        n += len(encoding.encode_ordinary(text[start : run.start()]))
        n += len(encoding._core_bpe.encode_single_piece(text[run.start() : end].encode()))
        start = end
    return n + len(encoding.encode_ordinary(text[start:]))


def encoded_lengths(docs: DataFrame, ranks_text: str, split: str = SPLIT) -> DataFrame:
    """``doc_id, n_tokens`` for every row. ``ranks_text`` is the content of a tiktoken rank
    file. Null and empty texts have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks_text)

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            n = [encoded_length(encoding, text) if text else 0 for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": n})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(lengths, f"doc_id {kind}, n_tokens long")


def context_limits(lengths: DataFrame) -> DataFrame:
    """What a context limit keeps, for every length that occurs in ``lengths``.

    One row per distinct ``n_tokens``: ``context_limit, documents`` of exactly that
    length, ``fitting_documents`` (no longer), ``fitting_share`` (the quantile of
    this length), ``truncated_documents`` (longer), ``kept_tokens`` (all tokens if
    longer documents are cut at the limit) and ``lost_tokens``. A limit between
    two lengths follows from the row above it: each further token of limit keeps
    one token of each truncated document. No documents give no rows.

    Documents are counted by length before anything is ordered, so the running
    sums see one row per distinct length, never one per document.
    """
    histogram = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents"))
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    above = F.coalesce(F.sum("documents").over(longer), F.lit(0))
    tokens_above = F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(longer), F.lit(0))
    return histogram.select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        above.alias("truncated_documents"),
        (tokens_above - above * F.col("n_tokens")).alias("lost_tokens"),
        F.sum("documents").over(everything).alias("all_documents"),
        F.sum(F.col("documents") * F.col("n_tokens")).over(everything).alias("all_tokens"),
    ).select(
        "context_limit",
        "documents",
        (F.col("all_documents") - F.col("truncated_documents")).alias("fitting_documents"),
        (1 - F.col("truncated_documents") / F.col("all_documents")).alias("fitting_share"),
        "truncated_documents",
        (F.col("all_tokens") - F.col("lost_tokens")).alias("kept_tokens"),
        "lost_tokens",
    )


ship_with_tasks(__name__)
