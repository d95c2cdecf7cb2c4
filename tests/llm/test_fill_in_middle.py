"""Fill-in-the-middle texts against a plain version that cuts lists of lines."""

from __future__ import annotations

import hashlib
import re

from prepcast.llm.fill_in_middle import LineTree, rearranged
from prepcast.llm.jobs import fill_in_middle_texts


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if doc_id is None else doc_id}")
    one, other, _, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(lines), "plain", None, None, sha(text), sha(text)
    i, j = sorted((one % (len(lines) + 1), other % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:i]), "".join(lines[i:j]), "".join(lines[j:])
    if order % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), sha(f"<S>{suffix}<P>{prefix}<M>{middle}"), sha(text)
    return doc_id, len(lines), "psm", len(prefix), len(middle), sha(f"<P>{prefix}<S>{suffix}<M>{middle}"), sha(text)


def test_every_document_matches_the_plain_version(spark, odd_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet").collect()
    found = fill_in_middle_texts(spark, odd_folder).collect()
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert sorted(map(str, map(tuple, found))) == sorted(str(plain_version(r.doc_id, r.text)) for r in docs)


def test_no_documents_give_no_rows(spark, empty_folder):
    assert fill_in_middle_texts(spark, empty_folder).count() == 0


def test_cuts_do_not_depend_on_the_blocks():
    text = "é\n\nab c\nüü\n\n\nlast".encode()
    lines = re.findall(rb"[^\n]*\n|[^\n]+", text)
    for block in (1, 2, 3, 5, 64):
        tree = LineTree(text, block)
        assert tree.lines == len(lines)
        for n in range(len(lines) + 1):
            head = b"".join(lines[:n])
            assert tree.cut(n) == (len(head), len(head.decode()))


def test_rates_of_rearranged_texts():
    forms = [rearranged(b"a\nb\n", str(i), rate=50, suffix_first=0)[1] for i in range(400)]
    assert set(forms) == {"plain", "psm"} and 150 < forms.count("psm") < 250
