"""Merkle manifest of a dataset: a digest of every row, and a proof that ties it to one root.

Each group of rows has a hash tree of its own, and the roots of the groups form one
more tree. On each level a node finds its siblings at fixed offsets before and
after it, and the first of each run of siblings hashes their parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepcast.llm.tables import stored

# Most children of a node.
FANOUT = 8


def record_digest(*values: Column) -> Column:
    """SHA-256 of some values in lowercase hex, null and any other value told apart."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` in ``tree`` by ``order``, and the tree's ``size``.

    The rows are sorted over all partitions. Each then counts on from the rows of
    its tree in the partitions before its own, so a tree of any size is numbered
    by all tasks together.
    """
    lined = stored(
        nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("at", F.monotonically_increasing_id()),
        "manifest-order",
    ).withColumn("part", F.shiftright("at", 33))
    parts = lined.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    # One row for each partition and tree that meet; its stored size lets Spark broadcast it if it is small.
    shifts = stored(
        parts.select(
            "tree", "part", (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"),
            F.sum("rows").over(tree).alias("size"),
        ),
        "manifest-shifts",
    )
    return lined.join(shifts, ["tree", "part"]).withColumn("position", F.col("at") + F.col("shift")).drop(
        "part", "at", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the digests ``before`` and ``after`` each in its run, and the ``parent``'s position."""
    run = "over (partition by tree, parent order by position)"
    before = [f"if(slot >= {k}, lag(digest, {k}) {run}, '')" for k in range(FANOUT - 1, 0, -1)]
    after = [f"if(slot + {k} < length, lead(digest, {k}) {run}, '')" for k in range(1, FANOUT)]
    return (
        nodes.selectExpr("*", f"position div {FANOUT} as parent", f"position % {FANOUT} as slot")
        .selectExpr("*", f"least({FANOUT}, size - {FANOUT} * parent) as length")
        .selectExpr("*", f"concat({', '.join(before)}) as before", f"concat({', '.join(after)}) as after")
        .drop("slot", "length")
    )


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the levels above them, up to the root of the largest tree."""
    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        first_children = _with_siblings(levels[-1]).where((F.col("size") > 1) & (F.col("position") % FANOUT == 0))
        levels.append(stored(
            first_children.select(
                "tree", F.col("parent").alias("position"), F.ceil(F.col("size") / FANOUT).alias("size"),
                F.sha2(F.concat("digest", "after"), 256).alias("digest"),
            ),
            "manifest-level",
        ))
        largest = -(-largest // FANOUT)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest, height`` of the root of each tree."""
    roots = None
    for height, nodes in enumerate(levels):
        found = nodes.where("size = 1").select("tree", "digest", F.lit(height).alias("height"))
        roots = found if roots is None else roots.unionByName(found)
    return roots


def _with_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest level with ``path``, the siblings met on the way up, and what ``roots`` holds for its tree.

    ``roots`` has ``tree, height, path`` and further columns. Paths are handed
    down level by level: a node adds its siblings to the path of its parent.
    """
    handed = [name for name in roots.columns if name not in ("tree", "height", "path")]
    paths = None
    for height in range(len(levels) - 1, -1, -1):
        above = roots.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("long").alias("parent"), F.col("path").alias("above"), *handed)
        if paths is not None:
            above = above.unionByName(
                paths.select("tree", F.col("position").alias("parent"), F.col("path").alias("above"), *handed))
        own = F.array(F.struct("before", "after"))
        paths = _with_siblings(levels[height]).join(above, ["tree", "parent"]).withColumn(
            "path", F.when(F.col("size") > 1, F.concat(own, "above")).otherwise(F.col("above"))
        ).drop("above", "before", "after", "parent")
    return paths


def prove_rows(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Tie every row's digest to the root of the whole table.

    ``leaves`` has a column ``leaf`` (see :func:`record_digest`); ``group`` names
    the column whose values have a tree each, in which leaves ascend by ``order``.
    Groups ascend bytewise as text, null first. Returns ``leaves`` with ``subroot``
    (of the group)``, root`` and ``path``: for each level the digests ``before`` and
    ``after`` the row's own node in its run, joined. A group of one leaf has it as
    subroot. Null orders come first; rows of equal order ascend by leaf, and equal
    leaves may change places, which changes no digest. No rows give no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(
        named.alias("tree"), F.col(order).alias("rank"), F.col("leaf").alias("digest"), F.struct("*").alias("row"),
        F.monotonically_increasing_id().alias("tie"),
    )
    levels = _levels(_placed(stored(rows, "manifest-leaves"), ["rank", "digest", "tie"]).drop("rank", "tie"))
    groups = stored(
        _roots(levels).select(
            F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("height").alias("group_height")),
        "manifest-groups",
    )
    upper = _levels(_placed(groups, ["name"]))
    top = _roots(upper).withColumnRenamed("digest", "root").withColumn(
        "path", F.array().cast("array<struct<before:string,after:string>>"))
    subroots = _with_paths(upper, top).select(
        F.col("name").alias("tree"), F.col("group_height").alias("height"), F.col("digest").alias("subroot"), "root", "path")
    return _with_paths(levels, stored(subroots, "manifest-subroots")).select("row.*", "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, lowest level first, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)
