"""License notices in documents, found by patience alignment with templates.

The templates are the usual short notices and file headers, in several wordings
for each license, and the full texts in the folder ``licenses``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame

from prepcast.functions.shipping import ship_with_tasks

# License notices by name, as they commonly stand in files.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This program is licensed under the GNU General Public License, version 2",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "all-rights-reserved": "All rights reserved",
}
COVERAGE = 0.8

# Names of licenses in running text; each is looked for after "under the", "under a" and "under".
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License", "BSD style license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "OFL-1.1": ["SIL Open Font License"],
    "CC0-1.0": ["CC0", "Creative Commons Zero"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "MPL": ["Mozilla Public License", "MPL"],
    "Apache": ["Apache License", "Apache Software License"],
    "CC-BY": ["CC BY", "Creative Commons Attribution License"],
}
# The same for licenses that are named with their version.
VERSIONS = {
    "Apache": (["Apache License", "Apache Software License", "Apache"], ["1.0", "1.1", "2.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["1", "2", "3"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], ["2", "2.1", "3"]),
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "GFDL": (["GNU Free Documentation License", "GFDL"], ["1.1", "1.2", "1.3"]),
    "Artistic": (["Artistic License"], ["1.0", "2.0"]),
}
CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
# Words that tell one license from another: a notice must have all those of its template.
TELLING = set(
    "mit isc bsd style clause simplified new modified boost zlib unlicense sil cc0 zero gpl lgpl agpl mpl epl gfdl "
    "apache mozilla eclipse artistic gnu lesser library affero documentation cc creativecommons attribution "
    "sharealike share noncommercial commercial noderivatives noderivs derivative sa nc nd under".split()
)
# A word found in the text of a license that is otherwise like another one's.
VARIANTS = {
    "GPL-3.0": [("remotely", "AGPL-3.0")],
    "CC-BY-4.0": [("noncommercial", "CC-BY-NC-4.0"), ("noderivatives", "CC-BY-ND-4.0")],
    "CC-BY-NC-4.0": [("noderivatives", "CC-BY-NC-ND-4.0")],
    "CC-BY-SA-4.0": [("noncommercial", "CC-BY-NC-SA-4.0")],
}
# Words of a run by which full texts are found, and the share of a text's runs that any copy has.
RUN_WORDS, RUN_SHARE = 3, 0.1
TAG = re.compile(r"(?i:\bSPDX-License-Identifier:)[ \t(]*[\w.+-]+(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+[\w.+-]+)*")


def full_version(version: str) -> str:
    return version if "." in version else f"{version}.0"


def common_wordings() -> list[tuple[str, str]]:
    """``(license, wording)`` of the usual short notices and standard headers."""
    found = list(NOTICES.items())
    named = [(license, name) for license, names in NAMES.items() for name in names]
    for family, (names, versions) in VERSIONS.items():
        for version in versions:
            license = f"{family}-{full_version(version)}"
            for name in names:
                for number in sorted({version, full_version(version)}):
                    named += [(license, f"{name} {number}"), (license, f"{name} version {number}")]
                named += [(license, f"{name} v{version}"), (license, f"{name}v{version}")]
            if family.endswith("GPL"):
                for name in names:
                    if name.endswith("License"):
                        header = f"under the terms of the {name} as published by the Free Software Foundation"
                        found.append((license, f"{header}, either version {version} of the License"))
                        found.append((license, f"{header}, version {version}"))
    for kind, names in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            license = f"CC-{kind}-{version}"
            named += [(license, f"CC {kind} {version}")]
            found.append((license, f"creativecommons.org/licenses/{kind}/{version}"))
            for name in names:
                for scope in ("", "International License", "Unported License"):
                    named.append((license, f"Creative Commons {name} {version} {scope}"))
                found.append((license, f"Creative Commons {name} {version} International License"))
    found += [(license, f"{under} {name}") for license, name in named for under in ("under the", "under a", "under")]
    found += [(license, f"under the terms of the {name}") for license, name in named]
    found += [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
         "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
         "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
        ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
        ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
        ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ]
    return found


def license_texts() -> dict[str, str]:
    """The full texts of common licenses by name."""
    return {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}


def words(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def one_spelling(tokens: list[str]) -> list[str]:
    """``tokens`` with the British spelling of "license" replaced."""
    return ["license" if token == "licence" else token for token in tokens] if "licence" in tokens else tokens


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of ``pairs`` (ordered by their first) in which the second rises too."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, place) in enumerate(pairs):
        at = bisect_left(ends, place)
        before.append(last[at - 1] if at else -1)
        if at == len(ends):
            ends.append(place)
            last.append(i)
        else:
            ends[at], last[at] = place, i
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


def align(text: Sequence[str], template: Sequence[str], at: int = 0, to: int = 0) -> list[tuple[int, int]]:
    """Matched places ``(in text, in template)`` by patience alignment.

    Words that occur once in both anchor the alignment; the gaps between anchors
    are aligned the same way. A gap without anchors matches from both its ends.
    """
    here, there = Counter(text), Counter(template)
    place = {word: i for i, word in enumerate(template)}
    anchors = _rising([(i, place[w]) for i, w in enumerate(text) if here[w] == 1 and there.get(w) == 1])
    found: list[tuple[int, int]] = []
    if not anchors:
        n = min(len(text), len(template))
        front = next((i for i in range(n) if text[i] != template[i]), n)
        back = next((i for i in range(n - front) if text[-1 - i] != template[-1 - i]), n - front)
        found += [(at + i, to + i) for i in range(front)]
        return found + [(at + len(text) - i, to + len(template) - i) for i in range(back, 0, -1)]
    i = j = 0
    for a, b in [*anchors, (len(text), len(template))]:
        if a > i and b > j:
            found += align(text[i:a], template[j:b], at + i, to + j)
        if a < len(text) and b < len(template):
            found.append((at + a, to + b))
        i, j = a + 1, b + 1
    return found


class Template:
    """One wording of a notice, with the words by which it is found."""

    def __init__(self, name: str, wording: Sequence[str], coverage: float):
        self.name, self.words = name, wording
        self.telling = {i for i, word in enumerate(wording) if word in TELLING or word[-1].isdigit()}
        self.must = {wording[i] for i in self.telling}
        # A notice covered to this share holds at least one of these words: the
        # longest, and one more of them than may be missing.
        missing = int(len(wording) * (1 - coverage) + 1e-9)
        self.needed = set(sorted(set(wording), key=lambda w: (-len(w), w))[: missing + 1])
        # A telling word is always there; "mit", "under" and "new" are common in prose, numbers too.
        rare = [word for word in self.must if word.isalpha() and word not in ("mit", "under", "new", "share", "style")]
        if rare:
            self.needed = {max(rare, key=lambda w: (len(w), w))}


class Scanner:
    """Finds short notices, tags and full license texts in one text after another."""

    def __init__(self, notices: list[tuple[str, str]], texts: dict[str, str], coverage: float):
        self.coverage = coverage
        wordings = {tuple(one_spelling(words(notice))): name for name, notice in reversed(notices)}
        self.templates = [Template(name, wording, coverage) for wording, name in wordings.items()]
        self.by_word: dict[str, list[int]] = {}
        for i, template in enumerate(self.templates):
            for word in template.needed:
                self.by_word.setdefault(word, []).append(i)
        self.names = {name.lower(): name for name in [*texts, *(name for name, _ in notices)]}
        self.texts = {name: one_spelling(words(text)) for name, text in texts.items()}
        self.shortest = min(map(len, self.texts.values()), default=0) * coverage
        # Runs of words that stand once in a full text: which text, and where.
        self.runs: dict[tuple[str, ...], list[tuple[str, int]]] = {}
        for name, text in self.texts.items():
            runs = list(zip(*(text[i:] for i in range(RUN_WORDS))))
            often = Counter(runs)
            for i, run in enumerate(runs):
                if often[run] == 1:
                    self.runs.setdefault(run, []).append((name, i))

    def short_notices(self, tokens: list[str]) -> Iterator[tuple[str, int, int, int, int]]:
        """``(name, words matched, words of the template, first word, last word)`` of short notices."""
        places: dict[str, list[int]] = {}
        for i, word in enumerate(tokens):
            if word in self.by_word:
                places.setdefault(word, []).append(i)
        for number in sorted({i for word in places for i in self.by_word[word]}):
            template = self.templates[number]
            size = len(template.words)
            done = -1
            for i in sorted({i for word in template.needed for i in places.get(word, [])}):
                if i <= done:
                    continue
                first, end = max(done + 1, i - size), i + size + 1
                while pairs := self.fit(tokens, first, end, template):
                    yield template.name, len(pairs), size, pairs[0][0], pairs[-1][0]
                    done = max(done, pairs[-1][0])
                    end = pairs[0][0]  # the same notice may stand before this one

    def fit(self, tokens: list[str], first: int, end: int, template: Template) -> list[tuple[int, int]]:
        """Matched places of ``template`` within the words from ``first`` to ``end``; empty if too few."""
        window = tokens[first:end]
        if not template.must.issubset(window):
            return []
        pairs = align(window, template.words, first)
        size = len(template.words)
        fits = (
            len(pairs) >= self.coverage * size
            and pairs[-1][0] - pairs[0][0] < 1.5 * size
            and template.telling.issubset(place for _, place in pairs)
        )
        return pairs if fits else []

    def full_texts(self, tokens: list[str]) -> Iterator[tuple[str, int, int, int, int]]:
        """The same for copies of full license texts.

        A copy's runs of words lie about as far from its start as in the license,
        which tells copies apart that follow each other.
        """
        if len(tokens) < self.shortest:
            return
        met: dict[str, list[tuple[int, int, int]]] = {}
        for i, run in enumerate(zip(*(tokens[i:] for i in range(RUN_WORDS)))):
            if run in self.runs:
                for name, place in self.runs[run]:
                    met.setdefault(name, []).append((i - place, i, place))
        for name, hits in met.items():
            text = self.texts[name]
            size = len(text)
            hits.sort()
            cuts = [i for i in range(1, len(hits)) if hits[i][0] - hits[i - 1][0] > size / 2]
            for begin, end in zip([0, *cuts], [*cuts, len(hits)]):
                if end - begin < RUN_SHARE * size:
                    continue
                chain = _rising(sorted((i, place) for _, i, place in hits[begin:end]))
                first = max(0, chain[0][0] - 2 * chain[0][1])
                last = chain[-1][0] + 2 * (size - chain[-1][1])
                pairs = align(tokens[first:last], text, first)
                if len(pairs) >= self.coverage * size and pairs[-1][0] - pairs[0][0] < 1.5 * size:
                    copy, called = set(tokens[pairs[0][0] : pairs[-1][0] + 1]), name
                    while variant := next((v for word, v in VARIANTS.get(called, []) if word in copy), None):
                        called = variant
                    yield called, len(pairs), size, pairs[0][0], pairs[-1][0]

    def tags(self, text: str, tokens: list[str]) -> Iterator[tuple[str, int, int, int, int]]:
        """The same for each license in the SPDX tags of ``text``."""
        if "spdx" not in tokens:
            return
        at = end = 0
        for tag in TAG.finditer(text):
            at += len(words(text[end : tag.start()]))
            end = tag.end()
            head, _, expression = tag[0].partition(":")
            first, place, operator = at, at + len(words(head)), ""
            for part in re.findall(r"[\w.+-]+", expression):
                size = len(words(part))
                if part not in ("AND", "OR", "WITH") and operator != "WITH" and size:
                    name = re.sub(r"(?i)(-only|-or-later|\+)$", "", part.rstrip("."))
                    length = place + size - first
                    yield self.names.get(name.lower(), name), length, length, first, place + size - 1
                    first = place + size
                operator = part
                place += size
                if part in ("AND", "OR", "WITH"):
                    first = max(first, place)
            at = place

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(name, coverage, first word, last word)`` of each notice; where several fit the
        same words, the one with most words matched, less those missing, stays."""
        tokens = one_spelling(words(text))
        found = [*self.short_notices(tokens), *self.full_texts(tokens), *self.tags(text, tokens)]
        found.sort(key=lambda x: (x[2] - 2 * x[1], x[0], x[3]))
        kept: list[tuple[str, float, int, int]] = []
        taken: list[tuple[int, int]] = []
        for name, matched, size, first, last in found:
            at = bisect_left(taken, (first, last))
            clear = (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or taken[at][0] > last)
            if clear:
                kept.append((name, matched / size, first, last))
                taken.insert(at, (first, last))
        return sorted(kept, key=lambda x: x[2])


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """License notices in the whole ``text`` of every document.

    Looks for the usual short notices and file headers, SPDX tags and full license
    texts, or only for ``notices`` (wordings by license) if given.

    One row per notice: ``doc_id, license, coverage`` (share of the template's words
    in order), ``first_word, last_word`` (places in the text) and ``notice`` (its words).
    Documents without one, null and empty texts give no rows; repeated rows are
    scanned one by one; other columns are ignored.
    """
    wordings = list(notices.items()) if notices else common_wordings()
    texts = {} if notices else license_texts()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(wordings, texts, coverage)
        for batch in batches:
            rows = [
                (doc_id, *notice, " ".join(words(text)[notice[2] : notice[3] + 1]))
                for doc_id, text in zip(batch["doc_id"], batch["text"])
                if text
                for notice in scanner.scan(text)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "first_word", "last_word", "notice"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, license string, coverage double, first_word long, last_word long, notice string"
    )


ship_with_tasks(__name__)
