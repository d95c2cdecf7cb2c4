"""Near-duplicate detection by exact comparison of SimHash fingerprints.

Fingerprints are dealt into tiles by their number of set bits. Two fingerprints
that differ in at most ``radius`` bits have counts at most ``radius`` apart, so
other pairs of tiles are skipped; the rest are compared in full with exclusive-or
and bit counts. Each pair of tiles returns a spanning forest of what it linked,
and the forests are joined into components by contracting the graph in rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepcast.functions.shipping import ship_with_tasks
from prepcast.llm.tables import stored

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
# Fingerprints in a tile: a task compares two of them.
TILE = 32_768


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over shingles of ``words`` words, as a signed number.

    A-Z are lower-cased and ASCII white space separates words. A bit is set if it
    is set in over half of the shingles' XXH64 hashes. Fewer words make one
    shingle; a text without words has fingerprint zero.
    """
    import xxhash

    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    last = ends.tolist()[words - 1 :] or [len(joined)]
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start : start + 65_536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` for every row of ``docs``."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, words) for text in batch["text"]], np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(hashed, f"doc_id {kind}, fingerprint long")


def linked_within(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the pairs of ``left`` x ``right`` that differ in at most ``radius`` bits.

    Returns each linked fingerprint but the roots, and its root.
    """
    nodes = np.unique(np.concatenate([left, right]))
    a, b = np.searchsorted(nodes, left), np.searchsorted(nodes, right)
    root = np.arange(len(nodes))
    x, y = left.view(np.uint64), right.view(np.uint64)
    for i in range(0, len(x), 64):
        for j in range(0, len(y), 8_192):
            near = np.bitwise_count(x[i : i + 64, None] ^ y[None, j : j + 8_192]) <= radius
            if not near.any():
                continue
            rows, columns = np.nonzero(near)
            pairs = np.stack([root[a[i + rows]], root[b[j + columns]]])
            pairs = pairs[:, pairs[0] != pairs[1]]
            if not pairs.size:
                continue
            for one, other in np.unique(np.sort(pairs, 0), axis=1).T.tolist():
                while root[one] != one:
                    one = root[one]
                while root[other] != other:
                    other = root[other]
                root[max(one, other)] = min(one, other)
            while (root[root] != root).any():
                root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """``a, b``: edges that connect all values of ``fingerprint`` within ``radius`` bits.

    ``prints`` has distinct values. There are at most as many edges for each pair
    of tiles as fingerprints in them, however many pairs are near.
    """
    counted = prints.select("fingerprint", F.bit_count("fingerprint").alias("bits"))
    sizes = {row["bits"]: row["n"] for row in counted.groupBy("bits").agg(F.count("*").alias("n")).collect()}
    tiles = F.array(*[F.lit(-(-sizes.get(bits, 0) // tile)) for bits in range(65)])
    bits, other = F.col("bits"), F.col("other_bits")
    own = F.pmod(F.xxhash64("fingerprint"), F.get(tiles, bits)).cast("int")
    met = (
        counted.select("fingerprint", "bits", own.alias("tile"), F.explode(F.sequence(
            F.greatest(bits - radius, F.lit(0)), F.least(bits + radius, F.lit(64)))).alias("other_bits"))
        .where(F.get(tiles, other) > 0)
        .select("*", F.explode(F.sequence(F.lit(0), F.get(tiles, other) - 1)).alias("other_tile"))
    )
    mine = F.struct(bits.alias("bits"), F.col("tile").alias("tile"))
    theirs = F.struct(other.alias("bits"), F.col("other_tile").alias("tile"))
    sided = met.select(
        "fingerprint",
        F.least(mine, theirs).alias("first"),
        F.greatest(mine, theirs).alias("second"),
        (mine > theirs).alias("is_second"),
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        values, second = group["fingerprint"].to_numpy(), group["is_second"].to_numpy()
        right = values[second]
        if group["first"].iloc[0] == group["second"].iloc[0]:
            right = values
        a, b = linked_within(values[~second], right, radius)
        return pd.DataFrame({"a": a, "b": b})

    keys = [F.col("first.bits") * F.lit(1 << 32) + F.col("first.tile"), F.col("second.bits") * F.lit(1 << 32) + F.col("second.tile")]
    return (
        sided.select("fingerprint", keys[0].alias("first"), keys[1].alias("second"), "is_second")
        .groupBy("first", "second")
        .applyInPandas(compare, "a long, b long")
    )


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``): equal roots mean connected.

    In each round every node moves to the neighbour (or itself) of the smallest
    hash, edges follow their ends, and edges within one node vanish. A constant
    share of the nodes goes each round. A hub with many edges only ever meets
    aggregations that combine within tasks, and joins that can split it.
    """
    edges = stored(edges.where("a <> b").distinct(), "links")
    place = None
    turn = 0
    while not edges.isEmpty():
        ends = edges.select(
            F.inline(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("next")) for x in "ab" for y in "ab"]))
        )
        moves = stored(
            ends.groupBy("node").agg(F.min_by("next", F.xxhash64("next", F.lit(turn))).alias("next")), "moves"
        )
        to_a, to_b = (moves.select(F.col("node").alias(x), F.col("next").alias(f"next_{x}")) for x in "ab")
        edges = stored(
            edges.join(to_a, "a").join(to_b, "b").where("next_a <> next_b")
            .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b")).distinct(),
            "links",
        )
        if place is None:
            place = moves.select("node", F.col("next").alias("root"))
        else:
            further = moves.select(F.col("node").alias("root"), "next")
            place = place.join(further, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        turn += 1
    return place if place is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS, tile: int = TILE
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Reads ``doc_id, text``; other columns are ignored. Returns one row per row of
    ``docs``: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id of the group. Texts without words (null, empty) share
    fingerprint zero and so a group. Null ids never name a group that has others.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    roots = components(near_links(smallest.select("fingerprint"), radius, tile))
    placed = smallest.join(roots, smallest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")
    )
    names = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = stored(placed.join(names, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


ship_with_tasks(__name__)
