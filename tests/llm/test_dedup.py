"""Exact and near deduplication against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from prepcast.llm.exact_dedup import combine_copies, drop_exact_duplicates, exact_duplicates
from prepcast.llm.simhash import components, fingerprint, near_duplicates, near_links


def one_spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates_match_brute_force(odd_docs):
    groups = defaultdict(list)
    rows = [(r.doc_id, one_spaced(r.text)) for r in odd_docs.collect()]
    for doc_id, text in rows:
        groups[text].append(doc_id)
    expected = []
    for doc_id, text in rows:
        keep = min((i for i in groups[text] if i is not None), default=None)
        expected.append((doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, exact_duplicates(odd_docs).collect()))) == sorted(map(str, expected))


def test_equal_digests_do_not_merge_different_texts(spark):
    texts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    merged = combine_copies(texts.withColumn("digest", F.lit(b"same")), salts=2).collect()
    assert sorted((r.text, r.keep_id, r.group_size) for r in merged) == [("a", 1, 2), ("b", 2, 1)]


def test_dropping_leaves_one_row_per_text_with_all_columns(odd_docs):
    left = drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    texts = [one_spaced(r.text) for r in left.collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) == {one_spaced(r.text) for r in odd_docs.collect()}


def brute_fingerprint(text, words=4):
    import xxhash

    tokens = [t for t in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, radius):
    """``prints``: (id, fingerprint) pairs; returns the smallest id reachable from each."""
    left, found = set(range(len(prints))), {}
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            i = todo.pop()
            group.add(i)
            near = {j for j in left if bin(prints[i][1] ^ prints[j][1]).count("1") <= radius}
            left -= near
            todo += near
        name = min((prints[i][0] for i in group if prints[i][0] is not None), default=None)
        found |= {i: name for i in group}
    return found


def test_near_duplicates_match_brute_force(odd_docs):
    rows = [(r.doc_id, brute_fingerprint(r.text)) for r in odd_docs.collect()]
    groups = brute_components(rows, 4)
    expected = [(i, f"{p:016x}", groups[n]) for n, (i, p) in enumerate(rows)]
    for tile in (3, 32_768):
        found = near_duplicates(odd_docs, tile=tile).select("doc_id", "fingerprint", "component_id").collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_links_connect_chains_across_tiles(spark):
    rng = np.random.default_rng(2)
    prints = list(map(int, rng.integers(0, 2**63, 20)))
    for _ in range(150):  # chains of near fingerprints
        flips = sum(1 << int(b) for b in rng.choice(63, 3, replace=False))
        prints.append(prints[-1 if rng.random() < 0.9 else int(rng.integers(20))] ^ flips)
    prints = sorted(set(prints))
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    roots = {r.node: r.root for r in components(near_links(table, 4, tile=10)).collect()}
    found = defaultdict(set)
    for p in prints:
        found[roots.get(p, p)].add(p)
    expected = defaultdict(set)
    for i, name in brute_components([(p, p) for p in prints], 4).items():
        expected[name].add(prints[i])
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_empty_tables(no_docs):
    assert exact_duplicates(no_docs).count() == 0
    assert drop_exact_duplicates(no_docs).count() == 0
    assert near_duplicates(no_docs).count() == 0


def test_fingerprint_of_a_wordless_text_is_zero():
    assert fingerprint(None) == fingerprint(" \n") == 0
