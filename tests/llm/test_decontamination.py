"""Benchmark overlap against a brute-force search for every window."""

from __future__ import annotations

import random
import re

from prepcast.llm.decontamination import contamination
from tests.llm.conftest import made_up_texts


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window=13):
    rows = []
    for doc_id, text in docs:
        own = words(text)
        hit, met = set(), set()
        for item_id, item in items:
            theirs = words(item)
            width = min(window, len(theirs))
            for i in range(len(theirs) - width + 1) if theirs else ():
                for at in range(len(own) - width + 1):
                    if own[at : at + width] == theirs[i : i + width]:
                        hit.update(range(at, at + width))
                        met.add(item_id)
        rows.append((doc_id, len(own), len(hit), sorted(met), len(hit) > 0 and 20 * len(hit) >= len(own)))
    return rows


def test_overlap_matches_brute_force(spark, odd_docs):
    rng = random.Random(4)
    # Made-up benchmark items, some shorter than a window, and documents that quote them.
    items = [(str(i), t) for i, t in enumerate(made_up_texts(12, seed=9))]
    items += [("short", "Tan süd RÉ"), ("one", "zzz"), ("none", "!"), ("null", None), ("0", "pe pe pe pe pe pe pe pe pe pe pe pe pe pe")]
    docs = [(r.doc_id, r.text) for r in odd_docs.collect() if len(r.text or "") < 5_000]
    for i in range(30):
        quoted = words(rng.choice(items)[1])
        a = rng.randint(0, max(0, len(quoted) - 5))
        docs.append((100 + i, " ".join(made_up_texts(1, i)[0].split() + quoted[a : a + rng.randint(5, 40)] + ["Zzz"] * (i % 2))))
    docs += [(200, "pe " * 40), (201, "TAN, süd; ré"), (201, "tan süd ré")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = sorted(map(str, brute(docs, items)))
    assert sum("True" in row for row in expected) > 5
    for block in (200_000, 40):
        found = contamination(table, benchmark, block_windows=block)
        rows = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()]
        assert sorted(map(str, rows)) == expected


def test_empty_tables(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert contamination(no_docs, benchmark).count() == 0
    clean = contamination(odd_docs, benchmark)
    assert clean.count() == odd_docs.count()
    assert clean.where("contaminated or n_hit > 0 or n_items > 0").count() == 0
