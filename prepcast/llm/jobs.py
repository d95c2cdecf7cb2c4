"""The operators applied to the ``documents``, ``pages`` and ``benchmark`` tables of a folder.

Each job takes ``(spark, data_dir)`` and returns one row per document or page
unless it says otherwise. Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names on the driver; tasks get their content.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepcast.llm.decontamination import contamination
from prepcast.llm.exact_dedup import exact_duplicates
from prepcast.llm.fill_in_middle import fill_in_middle, original_text
from prepcast.llm.language import identify_languages, train_language_model
from prepcast.llm.lattice_lm import score_documents
from prepcast.llm.length_histogram import context_limits, encoded_lengths
from prepcast.llm.license_scan import license_notices
from prepcast.llm.manifest import folded_root, path_digest, prove_rows, record_digest
from prepcast.llm.ngram_join import similar_documents
from prepcast.llm.packing import pack_documents
from prepcast.llm.simhash import near_duplicates
from prepcast.llm.url_rules import UNWANTED_HOST_WORDS, address_rule, host_word_rule, judge_urls
from prepcast.llm.warc import archive_folder, read_archives, write_archives
from prepcast.sources.tables import read_table

# Hosts (with their subdomains) and starts of paths, and what to do with them.
ADDRESSES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# The id that closes a document in a packed sequence.
DOCUMENT_END = 2


def tokenizer_file(name: str) -> bytes:
    """Content of a tokenizer file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def id_remainder(divisor: int) -> Column:
    """CRC-32 of doc_id as text, modulo ``divisor``: deals documents into fixed parts."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url; ``rule`` is the address rule that decided."""
    rules = [address_rule(a, v) for a, v in ADDRESSES.items()] + [host_word_rule(w) for w in UNWANTED_HOST_WORDS]
    judged = judge_urls(read_table(spark, data_dir, "pages"), rules)
    by_address = F.col("rule").isin(*ADDRESSES)
    return judged.select(
        "page_id", "host", "path", F.when(by_address, F.col("rule")).alias("rule"), "verdict",
        F.when(~by_address, F.col("rule")).alias("host_word"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of a document in sequences of 4096 tokens, with a checksum of its ids."""
    packed = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode(), DOCUMENT_END
    )
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list their records."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(pages, archive_folder(spark))
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, archives).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def license_notice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, one row each."""
    return license_notices(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, with a digest of their ids."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_remainder(4) == 2
    found = identify_languages(docs, train_language_model(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    held_out = id_remainder(10) == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return score_documents(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def context_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each context limit keeps of the documents: one row per encoded length."""
    docs = read_table(spark, data_dir, "documents")
    return context_limits(encoded_lengths(docs, tokenizer_file("byte_bpe_50k.tiktoken").decode()))


def _hex_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training and put back together, as digests."""
    output, form = F.col("output"), F.col("form")
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", _hex_digest(output).alias("output_sha256"),
        _hex_digest(original_text(output, form)).alias("restored_sha256"),
    )


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the manifest's root, after lower-casing the text of a fixed third of them."""
    docs = read_table(spark, data_dir, "documents")
    record = ["doc_id", "source", "lang", "n_chars"]
    leaf = record_digest(*map(F.col, record), F.col("text"))
    changed = record_digest(*map(F.col, record), F.translate("text", UPPER, LOWER))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(id_remainder(3) == 0, changed).alias("changed"))
    proved = prove_rows(leaves, "lang", "doc_id").withColumn(
        "folded_root", folded_root(F.coalesce("changed", "leaf"), F.col("path")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their four-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"))
