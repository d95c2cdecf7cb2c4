"""Benchmark decontamination by winnowed word fingerprints.

Every window of consecutive words is represented by the smallest hash among the
shorter grams inside it. Equal windows have equal minima, so joining documents
and benchmark on these fingerprints finds every shared window; the words of the
few windows that meet are then compared, so a chance hit never counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepcast.llm.text import folded_words

# Consecutive words that count as copied, and words per hashed gram.
WINDOW = 13
GRAM = 8
# Benchmark windows broadcast at once, about 500 bytes each.
BLOCK_WINDOWS = 200_000


def _combine_neighbours(df: DataFrame, name: str, shift: int, combine) -> DataFrame:
    """Replace array ``name`` by ``combine(a[i], a[i + shift])`` for every i."""
    rest = F.greatest(F.size(name) - shift, F.lit(0))
    return df.withColumn(name, F.zip_with(F.slice(name, 1, rest), F.slice(name, shift + 1, rest), combine))


def _sliding(df: DataFrame, name: str, width: int, combine) -> DataFrame:
    """Replace array ``name`` by ``combine`` over each ``width`` neighbours.

    The span doubles with each step, so ``width`` values cost about log2(width)
    passes. The last step may overlap, which suits a minimum and a hash alike.
    Explode the result with an ``_outer`` generator only: for the others Spark
    derives a filter on the array, and planning it unfolds every step.
    """
    span = 1
    while span < width:
        shift = min(span, width - span)
        df = _combine_neighbours(df, name, shift, combine)
        span += shift
    return df


def window_fingerprints(df: DataFrame, width: int) -> DataFrame:
    """Add ``minima``: for each window of ``width`` words of array ``words``, the
    smallest hash of a gram within it. Fewer words give an empty array."""
    gram = min(GRAM, width // 2 + 1)
    df = df.withColumn("minima", F.transform("words", lambda word: F.xxhash64(word)))
    df = _sliding(df, "minima", gram, lambda a, b: F.xxhash64(a, b))
    return _sliding(df, "minima", width - gram + 1, lambda a, b: F.least(a, b))


def _benchmark_windows(items: DataFrame, widths: list[int], window: int) -> DataFrame:
    """``fingerprint, width, passage, item_id`` of every window of the items."""
    found = None
    for width in widths:
        own = items.where(F.least(F.size("words"), F.lit(window)) == width)
        part = (
            window_fingerprints(own, width)
            .select("item_id", "words", F.posexplode_outer("minima").alias("at", "fingerprint"))
            .select(
                "fingerprint",
                F.lit(width).alias("width"),
                F.slice("words", F.col("at") + 1, width).alias("passage"),
                "item_id",
            )
        )
        found = part if found is None else found.unionByName(part)
    return found.where(F.col("fingerprint").isNotNull()).distinct()


def _covered(spans: Column) -> Column:
    """Words inside at least one of ``spans``, an array of ``(first, end)``."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("words"))

    def add(seen, span):
        fresh = span["end"] - F.greatest(seen["upto"], span["first"])
        return F.struct(
            F.greatest(seen["upto"], span["end"]).alias("upto"),
            (seen["words"] + F.greatest(fresh, F.lit(0))).alias("words"),
        )

    return F.aggregate(F.array_sort(spans), start, add, lambda seen: seen["words"])


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    share: float = 0.05,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """How much of each document repeats benchmark items.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other
    columns are ignored, whatever their names. A word counts as hit if it lies
    in a run of ``window`` words that an item also has; an item with fewer words
    is looked for as a whole. Returns one row per row of ``docs``: ``doc_id,
    n_words, n_hit, n_items, items`` (their ids in order) and ``contaminated``
    (some word is hit, and hits are at least ``share`` of the words).

    Null and wordless texts have no words and are never contaminated; wordless
    items match nothing; an item without an id marks words but is not listed.
    Repeated documents each get their row.

    Documents are read once and never shuffled: benchmark windows are broadcast
    in blocks of at most about ``block_windows``, and only hits leave a task.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), folded_words(F.col("text")).alias("words")
    )
    size = F.size("words")
    counts = (
        items.groupBy(F.least(size, F.lit(window)).alias("width"))
        .agg(F.sum(F.greatest(size - window, F.lit(0)) + 1).alias("windows"))
        .where("width > 0")
        .collect()
    )
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        folded_words(F.col("text")).alias("words"),
    )
    # The first entry is no fingerprint: it keeps a row for documents without a hit.
    nothing = F.array(F.lit(None).cast("long"))
    hits = None
    if counts:
        widths = sorted(row["width"] for row in counts)
        windows = _benchmark_windows(items, widths, window)
        series = texts
        for width in widths:
            series = window_fingerprints(series, width).withColumnRenamed("minima", f"minima_{width}")
        by_width = F.array(
            *[
                F.struct(F.lit(width).alias("width"), F.concat(nothing, f"minima_{width}").alias("minima"))
                for width in widths
            ]
        )
        series = series.select("row", "doc_id", "words", F.inline_outer(by_width)).select(
            "row", "doc_id", "words", "width", F.posexplode_outer("minima").alias("at", "fingerprint")
        )
        blocks = -(-sum(row["windows"] for row in counts) // block_windows)
        for block in range(blocks):
            part = windows.where(F.pmod("fingerprint", F.lit(blocks)) == block) if blocks > 1 else windows
            same_print = (series["fingerprint"] == part["fingerprint"]) & (series["width"] == part["width"])
            # Compared after the join: as a join key, every window would build its passage.
            same_words = F.slice(series["words"], F.greatest(series["at"], F.lit(1)), series["width"]) == part["passage"]
            met = (
                series.join(F.broadcast(part), same_print, "left")
                .where((series["at"] == 0) | (part["width"].isNotNull() & same_words))
                .select(
                    "row",
                    "doc_id",
                    F.size("words").alias("n_words"),
                    F.when(
                        part["width"].isNotNull(),
                        F.struct((series["at"] - 1).alias("first"), (series["at"] - 1 + part["width"]).alias("end")),
                    ).alias("span"),
                    "item_id",
                )
            )
            hits = met if hits is None else hits.unionByName(met)
    else:
        hits = texts.select(
            "row",
            "doc_id",
            F.size("words").alias("n_words"),
            F.lit(None).cast("struct<first:int,end:int>").alias("span"),
            F.lit(None).cast("string").alias("item_id"),
        )
    n_hit = F.col("n_hit")
    return (
        hits.groupBy("row", "doc_id", "n_words")
        .agg(F.collect_set("span").alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items"))
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), _covered(F.col("spans")).cast("long").alias("n_hit"), "items")
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            "items",
            ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(share))).alias("contaminated"),
        )
    )
