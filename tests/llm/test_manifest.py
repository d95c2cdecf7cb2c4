"""The Merkle manifest against a plain version that builds the trees from lists."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from prepcast.llm.jobs import manifest_audit
from prepcast.llm.manifest import folded_root, prove_rows


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for each node the digests before and after it on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    paths[i].append((nodes[run.start : k], nodes[k + 1 : run.stop]))
        members = [[i for k in run for i in members[k]] for run in runs]
        nodes = [joined(*nodes[run.start : run.stop]) for run in runs]
    return nodes[0], paths


def plain_version(docs):
    groups = defaultdict(list)
    for row in docs:
        groups[row.lang].append((row.doc_id is not None, row.doc_id, leaf_of(row, row.text), row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    grown = []
    for name in names:
        rows = sorted(groups[name], key=lambda r: r[:3])
        grown.append((rows, *tree([r[2] for r in rows])))
    root, upper = tree([subroot for _, subroot, _ in grown])
    for (rows, subroot, paths), above in zip(grown, upper):
        for (_, doc_id, leaf, row), path in zip(rows, paths):
            path = path + above
            text = row.text
            if text is not None and zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf_of(row, text)
            for before, after in path:
                node = joined(*before, node, *after)
            proof = joined(*("".join(before + after) for before, after in path))
            yield doc_id, leaf, subroot, root, proof, node, node == root


def test_every_document_matches_the_plain_version(spark, odd_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet").collect()
    found = sorted(map(str, map(tuple, manifest_audit(spark, odd_folder).collect())))
    assert found == sorted(map(str, plain_version(docs)))
    assert any("False" in row for row in found)


def test_no_documents_give_no_rows(spark, empty_folder):
    assert manifest_audit(spark, empty_folder).count() == 0


def test_one_row_is_its_own_root_and_large_groups_span_partitions(spark):
    leaves = spark.range(700).select(
        F.when(F.col("id") > 0, F.lit("x")).alias("kind"), "id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    alone = prove_rows(leaves.where("id = 0"), "kind", "id").first()
    assert alone.leaf == alone.subroot == alone.root and alone.path == []
    proved = prove_rows(leaves.repartition(5), "kind", "id")
    assert proved.where(folded_root(F.col("leaf"), F.col("path")) == F.col("root")).count() == 700
    expected, _ = tree([joined(str(i)) for i in range(1, 700)])
    assert {r.subroot for r in proved.where("id > 0").select("subroot").distinct().collect()} == {expected}
