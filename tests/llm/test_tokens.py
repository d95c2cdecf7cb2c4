"""Packing, length histogram, license notices and the two models."""

from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepcast.llm.language import forward_backward, identify_languages, train, train_language_model
from prepcast.llm.lattice_lm import Lattice, score_documents
from prepcast.llm.length_histogram import context_limits, encoded_lengths
from prepcast.llm.license_scan import NOTICES, license_notices, license_texts
from prepcast.llm.packing import _encoder, hilbert_keys, pack_documents
from tests.llm.conftest import made_up_texts


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_hilbert_curve_visits_neighbours():
    cells = np.array(list(product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1)
    assert (steps == 1).all()


def test_words_encoded_apart_equal_whole_texts():
    from tokenizers import Tokenizer

    content = tokenizer_file("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(content)
    rng = random.Random(3)
    letters = "aBzÉßÿŸİıσΣ\u0301'’._-!<|>5²ªµ\x85\xa0\t\r \n"  # made-up mixtures of every kind of character
    texts = ["".join(rng.choices(letters, k=12)) for _ in range(3000)]
    texts += ["<|endoftext|>", "a<|endoftext|>b", "IT'S.", "don't.'", "(Äb)", "", None]
    for text, ids in zip(texts, _encoder(content, 2)(texts)):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_packing_is_an_exact_round_trip(odd_docs, no_docs):
    from tokenizers import Tokenizer

    content = tokenizer_file("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(content)
    rows = pack_documents(odd_docs, content, 2, length=64).collect()
    sequences, texts = {}, {}
    for r in rows:
        assert len(r["ids"]) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, np.frombuffer(r["ids"], "<u4").tolist()))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    expected = {}
    for r in odd_docs.distinct().collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        expected[r.doc_id, len(ids)] = ids
    assert texts.keys() == expected.keys()
    for key, pieces in texts.items():
        repeats = 2 if key[0] == 44 else 1  # the repeated row is packed twice
        joined = [i for _, ids in sorted(pieces) for i in ids]
        assert len(joined) == repeats * len(expected[key])
        if repeats == 1:
            assert joined == expected[key]
    assert pack_documents(no_docs, content, 2).count() == 0


def test_context_limits_match_direct_sums(odd_docs, no_docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken").decode()
    lengths = encoded_lengths(odd_docs, ranks)
    n = [r.n_tokens for r in lengths.collect()]
    assert len(n) == odd_docs.count() and min(n) == 0
    rows = context_limits(lengths).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(n))
    for r in rows:
        limit = r.context_limit
        assert r.documents == n.count(limit)
        assert r.fitting_documents == sum(x <= limit for x in n)
        assert r.kept_tokens == sum(min(x, limit) for x in n)
        assert r.kept_tokens + r.lost_tokens == sum(n)
    assert context_limits(encoded_lengths(no_docs, ranks)).count() == 0


def test_planted_notices_are_found(spark, odd_docs, no_docs):
    names = sorted(NOTICES)
    # Made-up documents that each quote one notice in capitals or over several lines.
    docs = []
    for i, (name, prose) in enumerate(zip(names * 3, made_up_texts(3 * len(names)))):
        notice = NOTICES[name].upper() if i % 3 else NOTICES[name].replace(" ", "\n")
        docs.append((i, f"{prose}\n{notice}.\n{prose}"))
    docs.append((99, "all of the rights that " + "ka " * 30 + "reserved"))
    found = license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, (names * 3)[i]) for i in range(3 * len(names))]
    assert license_notices(odd_docs).count() == license_notices(no_docs).count() == 0


# Headers and sentences as they stand in source files and on web pages.
WORDINGS = {
    "GPL-3.0": "GNU Bash is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-2.0": "This file is free software; you may copy it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation; version 2.",
    "LGPL-2.1": "The GNU C Library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
    "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or later.",
    "CC-BY-4.0": "Except where otherwise noted, this site is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-SA-3.0": "Content is available under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported licence.",
    "ISC": "node-semver is made available under the ISC License.",
    "MIT": "jQuery is provided under the MIT license.",
    "MPL-2.0": "/* SPDX-License-Identifier: MPL-2.0 */",
}


def test_usual_wordings_are_found(spark):
    docs = [(name, f"{prose} {text} {prose}") for (name, text), prose in zip(WORDINGS.items(), made_up_texts(len(WORDINGS)))]
    docs.append(("Apache-2.0, MIT", "// SPDX-License-Identifier: (Apache-2.0 OR MIT)\nfn main() {}"))
    found = {}
    for r in license_notices(spark.createDataFrame(docs, "doc_id string, text string")).collect():
        found.setdefault(r.doc_id, []).append(r.license)
    assert {name: ", ".join(sorted(licenses)) for name, licenses in found.items()} == {name: name for name, _ in docs}


def test_notices_after_each_other_are_all_found(spark):
    texts = [f"ka lo mi tan {' '.join(['All rights reserved.'] * n)} pe on ka lo" for n in range(1, 6)]
    found = license_notices(spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string"))
    places = sorted((r.doc_id, r.first_word, r.last_word) for r in found.collect())
    assert places == [(n, 4 + 3 * i, 6 + 3 * i) for n in range(1, 6) for i in range(n)]


def test_pasted_licenses_are_measured(spark):
    texts = license_texts()
    # Made-up damage: every tenth word is another one.
    damaged = {name: " ".join("ka" if i % 10 == 5 else w for i, w in enumerate(t.split())) for name, t in texts.items()}
    docs = [(name, f"{prose} {texts[name]} {damaged[name]}") for name, prose in zip(texts, made_up_texts(len(texts)))]
    found = {}
    for r in license_notices(spark.createDataFrame(docs, "doc_id string, text string")).orderBy("first_word").collect():
        found.setdefault(r.doc_id, []).append((r.license, r.coverage))
    for name in texts:
        (whole, full), (part, share) = found[name]
        assert whole == part == name
        assert full == 1 and 0.8 < share < 0.95



def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    scores, links = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    first = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    chance, pairs = forward_backward(scores, first, links)
    expected, expected_pairs, total = np.zeros((7, 3)), np.zeros((3, 3)), 0.0
    for path in product(range(3), repeat=7):
        weight = np.exp(sum(scores[i, k] for i, k in enumerate(path)) + sum(links[path[i - 1], path[i]] for i in range(7) if not first[i]))
        total += weight
        for i, k in enumerate(path):
            expected[i, k] += weight
            if not first[i]:
                expected_pairs[path[i - 1], k] += weight
    assert np.allclose(chance, expected / total)
    assert np.allclose(pairs, expected_pairs / total)


def test_languages_of_held_out_and_switching_text(spark):
    rng = random.Random(1)
    # Two made-up languages with their own endings.
    word = lambda ends: "".join(rng.choices("abcdefg", k=3)) + rng.choice(ends)
    text = lambda ends: " ".join(word(ends) for _ in range(40))
    ends = {"xx": ["ing", "ed"], "yy": ["ung", "ede"]}
    rows = [(i, text(ends[lang]), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame(rows + [(500, None, "xx"), (501, " 12 !", "yy"), (502, "", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs, F.col("doc_id") < 60)
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows)
    assert found[500] == found[501] == found[502] == ("und", 0.0)
    mixed = identify_languages(docs.limit(1).withColumn("text", F.lit(text(ends["xx"]) + " " + text(ends["yy"]))), model).first()
    assert 0.4 < mixed.score < 0.6
    assert train_language_model(docs, F.lit(False)) is None
    assert identify_languages(docs, None).where("lang_pred <> 'und'").count() == 0


def test_lattice_sums_all_segmentations():
    pieces = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -3.0, "▁ab": -4.0}
    lattice = Lattice(pieces, np.full(256, -9.0))

    def brute(rest):
        if not rest:
            return 1.0
        total = np.exp(-9.0 * len(rest[0].encode())) * brute(rest[1:])
        return total + sum(np.exp(s) * brute(rest[len(p) :]) for p, s in pieces.items() if rest.startswith(p))

    words = ["ab", "a", "bab", "é", "abab"]
    assert np.allclose(lattice.log_probability(words), [np.log(brute("▁" + w)) for w in words])
    better = lattice.expected_counts(["ab"], np.array([2.0]))
    assert 0 < better.sum() < 2 * 3 + 1e-9


def test_base_score_matches_direct_count(odd_docs, no_docs):
    import re
    from collections import Counter

    docs = odd_docs.withColumn("learn", F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True)))
    split = lambda text: [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [None]
    rows = docs.select("doc_id", "text", "learn").collect()
    counts = Counter(w for r in rows if r.learn for w in split(r.text))
    n, distinct = sum(counts.values()), len(counts)
    expected = []
    for r in rows:
        tokens = split(r.text)
        base = sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (distinct + 1))) for w in tokens)
        expected.append((str(r.doc_id), len(tokens), sum(counts[w] > 0 for w in tokens), n, base))
    model = tokenizer_file("piece_bpe_32k.model")
    found = score_documents(docs, model).collect()
    assert all(r.score < 0 for r in found)
    found = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found)
    for a, b in zip(found, sorted(expected), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4])
    assert score_documents(no_docs.withColumn("learn", F.lit(True)), model).count() == 0
