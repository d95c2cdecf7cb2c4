"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepcast.llm.jobs import similar_document_groups
from prepcast.llm.ngram_join import (
    _needed, agreeing, linked, must_agree, ngrams, signatures, similar_documents,
)
from tests.llm.conftest import made_up_texts


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
    return {" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_version(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    for i, (doc_id, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[i] and rows[j][0] is not None]
        yield doc_id, len(sets[i]), min(ids, default=None)


def near_copies(n, seed=1):
    """Texts of 3 to 300 made-up words, most of them others with a few words changed."""
    rng = random.Random(seed)
    texts = [" ".join(made_up_texts(rng.randint(1, 9), seed=i)) for i in range(20)]
    while len(texts) < n:
        words = rng.choice(texts).split(" ")
        for _ in range(rng.randint(0, max(1, len(words) // 30))):
            words[rng.randrange(len(words))] = f"w{rng.randrange(9)}"
        texts.append(" ".join(words))
    return texts


def test_odd_documents_match_the_plain_version(spark, odd_folder):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_folder}/documents.parquet").collect()]
    found = similar_document_groups(spark, odd_folder).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_version(docs)))


@pytest.mark.parametrize("block", [2_000_000, 3_000])
def test_near_copies_match_the_plain_version(spark, block):
    rows = list(enumerate(near_copies(250)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = sorted(tuple(r) for r in similar_documents(docs, block=block).collect())
    assert found == sorted(plain_version(rows))
    assert len({group for _, _, group in found}) < 200


def test_no_documents_give_no_rows(spark, empty_folder):
    assert similar_document_groups(spark, empty_folder).count() == 0


def test_similar_sets_always_share_a_value_and_enough_parts():
    rng = np.random.default_rng(4)
    for size in [*range(1, 60), 100, 333, 1000, 5000]:
        for _ in range(10):
            pool = rng.integers(0, 1 << 63, 2 * size + 2, np.uint64) * np.uint64(2)
            a = np.unique(pool[:size])
            most = 15 * size // 100  # replaced or left out: at least 85 % of the union stays common
            lost = int(rng.integers(0, most + 1))
            b = np.unique(np.concatenate([a[lost:], pool[size : size + (most - lost) // 2]]))
            common = len(np.intersect1d(a, b))
            if 100 * common < 85 * (len(a) + len(b) - common):
                continue
            (values, parts), (others, other_parts) = signatures(a), signatures(b)
            shared = np.intersect1d(values, others)
            assert len(shared)
            side = int(shared[0]) & 1
            rows = np.array([list(parts[side]), list(other_parts[side])])
            assert (rows[0] == rows[1]).sum() >= must_agree(rows.shape[1])
            assert agreeing(rows).tolist() == [0, 0] and linked([a, b]).tolist() == [0, 0]


def test_sizes_with_few_and_with_many_filled_parts_share_values():
    rng = np.random.default_rng(5)
    for size in range(2, 400):
        for _ in range(5):
            a = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            b = a[15 * size // 100 :]  # another size, other empty parts, often another class
            assert len(np.intersect1d(signatures(a)[0], signatures(b)[0]))


def test_filter_keeps_all_needed_texts_and_few_others(spark):
    texts = spark.range(20_000).select(F.xxhash64("id").alias("text_hash"), F.col("id").cast("string").alias("text"))
    wanted = texts.where("text % 7 = 0").select("text_hash")
    kept = {int(r.text) for r in _needed(texts, wanted).collect()}
    assert kept >= set(range(0, 20_000, 7))
    assert len(kept) < 2_900


def test_words_are_hashed_whatever_their_length():
    long = "x" * 70
    assert len(ngrams(f"{long}a b c d {long}b b c d".encode())) == 5
    assert ngrams(b"A b\tC").tolist() == ngrams(b"a  b c\n").tolist() != ngrams(b"a b").tolist()
