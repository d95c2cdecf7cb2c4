"""Similarity join of documents by the Jaccard index of their word n-grams.

Overlaps come from the product of the sparse document by n-gram matrix with its
transpose, block by block. Documents meet in a block only if they could be similar:
each set of n-grams is dealt into so many parts that two similar sets must agree
in some of them. How many follows from their sizes alone, so no similar pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepcast.functions.shipping import ship_with_tasks
from prepcast.llm.simhash import components
from prepcast.llm.tables import stored

SHINGLE_WORDS, PERCENT = 4, 85
# N-grams in a block (a task multiplies two blocks at most), where each document counts as
# DOCUMENT more, and rows multiplied at a time.
BLOCK_NGRAMS, DOCUMENT, ROWS = 2_000_000, 250, 64
# Candidates whose parts are compared in one task.
CANDIDATES = 50_000
# Bits of the filter that tells which texts are needed (16 MB), in bitmaps of BITMAP each.
FILTER_BITS, BITMAP = 1 << 27, 1 << 15
# Texts a task remembers to describe copies only once.
REMEMBERED = 100_000
# Words hashed at a time, and the longest word hashed by byte positions.
WORDS, LONG_WORD = 200_000, 64

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, LONG_WORD + 1, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, A-Z lower-cased."""
    import xxhash

    data = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(~SPACES[data], prepend=False, append=False))
    begin, size = edges[::2], edges[1::2] - edges[::2]
    hashes = np.zeros(len(begin), np.uint64)
    for start in range(0, len(begin), WORDS):
        some = slice(start, start + WORDS)
        short = np.minimum(size[some], LONG_WORD)
        first = np.cumsum(short) - short
        place = np.arange(short.sum()) - np.repeat(first, short)
        letters = data[place + np.repeat(begin[some], short)].astype(np.uint64)
        hashes[some] = np.add.reduceat(letters * FACTORS[place], first) + short.astype(np.uint64) * FACTORS[-1]
    for i in np.flatnonzero(size > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(data[begin[i] : begin[i] + size[i]].tobytes())
    return hashes


def ngrams(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``words`` words; fewer words are one run."""
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    length = min(words, len(hashes))
    runs = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        runs = mixed(runs + hashes[k : k + len(runs)])
    return np.unique(runs)


def size_classes(percent: int, largest: int) -> list[int]:
    """First sizes of classes so wide that similar sets lie in the same class or in neighbouring ones.

    Ends with those of the two classes after that of ``largest``."""
    first = [1, 2]
    while first[-2] <= largest:
        first.append(max(first[-1] * 3 // 2, -(-100 * first[-1] // percent)) + 1)
    return first


def signatures(grams: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, list[bytes]]:
    """Values of which two sets share at least one if ``percent`` % or more of their union is common.

    Sets of a class differ in at most ``apart`` n-grams if they are similar. Dealt
    by hash into more parts than that, they agree in the others; :func:`must_agree`
    tells in how many. A part without n-grams says little, so empty parts only
    count for sets with so many that no other part is sure to agree.

    A set near the next class has values for that one too. Also returns a byte for
    each part, for even and for odd classes; the last bit of a value is that of its class.
    """
    size = len(grams)
    first = size_classes(percent, size)
    own = int(np.searchsorted(first, size, "right")) - 1
    found, parts_of = [], [b"", b""]
    for level in (own, own + 1):
        if level > own and 100 * size < percent * first[level]:
            break
        apart = (100 - percent) * 2 * (first[level + 1] - 1) // (100 + percent)
        parts = apart + 1 + apart // 8
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        sums = np.zeros(parts, np.uint64)
        filled = part[starts].astype(np.int64)
        sums[filled] = np.add.reduceat(mixed(grams), starts)
        use = filled[: apart + 1] if len(filled) > apart else np.arange(parts)
        values = mixed(sums[use] + mixed(use.astype(np.uint64) + np.uint64(level << 40)))
        found.append(values & ~np.uint64(1) | np.uint64(level & 1))
        parts_of[level & 1] = (sums >> np.uint64(56)).astype(np.uint8).tobytes()
    return np.concatenate(found), parts_of


def must_agree(parts: int) -> int:
    """In how many of its ``parts`` a set agrees with every similar one of the class."""
    return 1 + (parts - 1) // 9


def agreeing(parts: np.ndarray) -> np.ndarray:
    """For each row of ``parts`` the number of another one it could be similar to, directly or by steps, or its own."""
    enough = must_agree(parts.shape[1])
    root = np.arange(len(parts))
    left = root
    while len(left) > 1:
        seed, left = left[0], left[1:]
        front = [seed]
        while front and len(left):
            near = np.count_nonzero(parts[left] == parts[front.pop()], axis=1) >= enough
            root[left[near]] = seed
            front += left[near].tolist()
            left = left[~near]
    return root


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the number of another one that it is linked with, directly or by steps, or its own.

    Each document in turn is a row of the product. Its overlap with every document
    not yet reached is counted n-gram by n-gram, and kept if it is large enough for
    the two sizes. Reached documents leave the matrix, so a group of near copies
    is compared about as often as it has members.
    """
    size = np.array([len(s) for s in sets], np.int64)
    column = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), size)
    common = np.bincount(column)[column] > 1 if len(column) else np.zeros(0, bool)
    column, owner = column[common], owner[common]
    row_start = np.searchsorted(owner, np.arange(len(sets) + 1))
    root = np.arange(len(sets))
    open_ = np.ones(len(sets), bool)

    def postings() -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        kept = open_[owner]
        left = np.flatnonzero(open_)
        number = np.zeros(len(sets), np.int64)
        number[left] = np.arange(len(left))
        order = np.argsort(column[kept], kind="stable")
        ends = np.cumsum(np.bincount(column[kept], minlength=int(column.max(initial=0)) + 1))
        return left, number[owner[kept]][order], np.concatenate([[0], ends]), len(left)

    left, documents, bounds, built = postings()
    remaining = built
    for seed in range(len(sets)):
        if not open_[seed]:
            continue
        open_[seed] = False
        remaining -= 1
        front = [seed]
        while front and remaining:
            if remaining < built // 2:
                left, documents, bounds, built = postings()
            rows, front = front[:ROWS], front[ROWS:]
            grams = np.concatenate([column[row_start[r] : row_start[r + 1]] for r in rows])
            count = bounds[grams + 1] - bounds[grams]
            which = np.repeat(np.arange(len(rows)), [row_start[r + 1] - row_start[r] for r in rows])
            place = np.arange(count.sum()) + np.repeat(bounds[grams] - (np.cumsum(count) - count), count)
            cells = np.repeat(which, count) * len(left) + documents[place]
            overlap = np.bincount(cells, minlength=len(rows) * len(left)).reshape(len(rows), -1)
            enough = (100 + percent) * overlap >= percent * (size[rows][:, None] + size[left][None, :])
            reached = left[enough.any(0) & open_[left]]
            open_[reached] = False
            remaining -= len(reached)
            root[reached] = seed
            front += reached.tolist()
    return root


def ngram_sets(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_hash, node, n_shingles, signatures, even, odd`` of every row; see :func:`signatures`.

    Equal sets have equal nodes. Only the first of them in a task has the last three columns
    filled, so a text with very many copies does not gather in one place."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                nodes, sizes, found, even, odd = [], [], [np.zeros(0, np.uint64)], [], []
                ends = [0]
                for text in part.column(2).cast(pa.binary()):
                    grams = ngrams(text.as_py(), words)
                    node = int(mixed(mixed(grams) * np.uint64(3)).sum(dtype=np.uint64).view(np.int64))
                    new = len(grams) > 0 and node not in seen
                    values, parts = signatures(grams, percent) if new else (grams[:0], [b"", b""])
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen.add(node)
                    sizes.append(len(grams))
                    nodes.append(node)
                    found.append(values)
                    ends.append(ends[-1] + len(values))
                    even.append(parts[0])
                    odd.append(parts[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).view(np.int64))),
                     pa.array(even, pa.binary()), pa.array(odd, pa.binary())],
                    ["doc_id", "text_hash", "node", "n_shingles", "signatures", "even", "odd"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketch,
        f"doc_id {kind}, text_hash long, node long, n_shingles long, signatures array<long>, even binary, odd binary",
    )


def _in_blocks(members: DataFrame, group: str, weight: Column, block: int) -> DataFrame:
    """``members`` with ``block, first, second``: the groups of rows that one task compares.

    Small groups share a block. A group that weighs more than ``block`` is cut
    into several, and each two of them meet.
    """
    cuts = members.groupBy(group).agg(F.ceil(F.sum(weight) / block).alias("cuts")).where("cuts > 1")
    blocks = members.agg(F.ceil(F.sum(weight) / block)).first()[0] or 1
    dealt = (
        members.join(cuts, group, "left")
        .withColumn("cut", F.pmod(F.xxhash64("node"), "cuts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("cuts", F.lit(1)) - 1)))
    )
    shared = F.pmod(F.xxhash64(group), F.lit(blocks))
    return dealt.withColumns({
        "block": F.when(F.col("cuts") > 1, F.col(group)).otherwise(shared),
        "first": F.when(F.col("cuts") > 1, F.least("cut", "other")).otherwise(-1),
        "second": F.when(F.col("cuts") > 1, F.greatest("cut", "other")).otherwise(-1),
    }).drop("cuts", "cut", "other")


def _needed(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most rows whose ``text_hash`` is not in ``wanted``, ahead of any shuffle.

    One bit of a filter of fixed size stands for many hashes, so some others stay, and
    more of them the more are wanted; a join must follow. No wanted row goes.
    """
    bit = F.pmod("text_hash", F.lit(FILTER_BITS))
    bitmaps = (
        wanted.select(F.floor(bit / BITMAP).alias("bitmap"), (bit % BITMAP).alias("place"))
        .repartition("bitmap").groupBy("bitmap").agg(F.bitmap_construct_agg("place").alias("bits"))
    )
    byte = F.conv(F.hex(F.substring("bits", (bit % BITMAP / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, place) & 1") == 1
    return (
        texts.withColumn("bitmap", F.floor(bit / BITMAP)).join(F.broadcast(bitmaps), "bitmap")
        .withColumns({"byte": byte, "place": (bit % 8).cast("int")}).where(is_set)
        .drop("bitmap", "bits", "byte", "place")
    )


def _moved(node: np.ndarray, root: np.ndarray) -> pd.DataFrame:
    """An edge from each node to its root, if that is another one."""
    moved = root != np.arange(len(root))
    return pd.DataFrame({"a": node[moved], "b": node[root[moved]]})


def _candidates(sets: DataFrame) -> DataFrame:
    """``node, root``: nodes that could be similar have the same root; nodes without company are left out."""
    by_value = Window.partitionBy("value").orderBy("node")
    met = (
        sets.select("node", F.explode("signatures").alias("value"))
        .select("value", "node", F.lag("node").over(by_value).alias("other"))
        .where("other <> node")
    )
    members = stored(
        met.select("value", F.explode(F.array("node", "other")).alias("node")).distinct(), "ngram-members")
    parts = sets.groupBy("node").agg(F.max("even").alias("even"), F.max("odd").alias("odd"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        # Values of different classes may meet by chance; their numbers of parts tell them apart.
        group = group.assign(size=group["parts"].map(len)).sort_values(["value", "size"])
        value, node, parts = group["value"].to_numpy(), group["node"].to_numpy(), group["parts"].to_numpy()
        starts = np.flatnonzero(np.diff(value, prepend=value[0] - 1) | np.diff(group["size"], prepend=0))
        root = np.arange(len(node))
        for start, end in zip(starts, [*starts[1:], len(value)]):
            rows = np.frombuffer(b"".join(parts[start:end]), np.uint8).reshape(end - start, -1)
            root[start:end] = start + agreeing(rows)
        return _moved(node, root).drop_duplicates()

    links = (
        _in_blocks(members, "value", F.lit(1), CANDIDATES).join(parts, "node")
        .select("block", "first", "second", "value", "node",
                F.when(F.col("value").bitwiseAND(1) == 0, F.col("even")).otherwise(F.col("odd")).alias("parts"))
        .groupBy("block", "first", "second").applyInPandas(compare, "a long, b long")
    )
    return components(links)


def similar_documents(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, block: int = BLOCK_NGRAMS
) -> DataFrame:
    """Group documents linked by steps of at least ``percent`` % common word n-grams.

    Reads ``doc_id, text``; other columns are ignored. Returns one row per row of
    ``docs``: ``doc_id, n_shingles`` (distinct n-grams) and ``component_id``, the
    smallest doc_id of its group. A text of fewer words has one n-gram, all of it. Null and
    wordless texts have none and stay alone. Null ids never name a group that has others.

    N-grams, whole sets of them and texts are told apart by 64-bit hashes.
    """
    sets = stored(ngram_sets(docs, words, percent), "ngram-sets")
    one_text = F.min("text_hash").alias("text_hash")
    nodes = sets.groupBy("node").agg(one_text, F.first("n_shingles").alias("n")).join(_candidates(sets), "node")
    placed = stored(_in_blocks(stored(nodes, "ngram-nodes"), "root", F.col("n") + DOCUMENT, block), "ngram-blocks")

    def multiply(group: pd.DataFrame) -> pd.DataFrame:
        sets = [ngrams(text.encode(), words) for text in group["text"]]
        return _moved(group["node"].to_numpy(), linked(sets, percent))

    # Texts travel, not their n-grams, which take more room, and only those with company. Copies
    # are dropped within each task first.
    texts = _needed(docs.select(F.xxhash64("text").alias("text_hash"), "text"), placed).dropDuplicates(["text_hash"])
    links = (
        texts.join(placed.select("text_hash", "node", "block", "first", "second"), "text_hash")
        .groupBy("block", "first", "second").applyInPandas(multiply, "a long, b long")
    )
    roots = components(links)
    smallest = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    named = smallest.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = stored(named.join(names, "root").select("node", "component_id"), "ngram-groups")
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return sets.where("n_shingles > 0").join(groups, "node").select("doc_id", "n_shingles", "component_id").unionByName(alone)


ship_with_tasks(__name__)
