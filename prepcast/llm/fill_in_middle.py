"""Fill-in-the-middle training texts: a document with its middle moved to the end.

A text is cut after two of its lines. The cuts are found in a Fenwick tree over
fixed blocks of the text, so only two blocks are ever searched byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepcast.functions.shipping import ship_with_tasks

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
# Bytes in a block, and documents rewritten at a time.
BLOCK, DOCUMENTS = 4096, 200


class LineTree:
    """Fenwick tree over the blocks of a UTF-8 text, summing lines that end and code points that begin in each."""

    def __init__(self, text: bytes, block: int = BLOCK):
        data = np.frombuffer(text, np.uint8)
        self.block = block
        self.ends = data == ord("\n")
        self.ends[-1:] = True  # the last line may lack its line feed
        self.begins = (data & 0xC0) != 0x80
        first = np.arange(0, len(data), block)
        counts = [np.add.reduceat(marked, first, dtype=np.int64) for marked in (self.ends, self.begins)]
        upto = np.zeros((len(first) + 1, 2), np.int64)
        np.cumsum(np.stack(counts, 1), 0, out=upto[1:])
        node = np.arange(len(upto))
        self.sums = upto - upto[node & (node - 1)]
        self.lines = int(upto[-1, 0])

    def cut(self, lines: int) -> tuple[int, int]:
        """Bytes and code points in the first ``lines`` lines."""
        if lines == 0:
            return 0, 0
        block, points = 0, 0
        step = 1 << (len(self.sums) - 1).bit_length()
        while step := step >> 1:
            if block + step < len(self.sums) and self.sums[block + step, 0] < lines:
                block += step
                lines -= int(self.sums[block, 0])
                points += int(self.sums[block, 1])
        start = block * self.block
        end = start + int(np.flatnonzero(self.ends[start : start + self.block])[lines - 1]) + 1
        return end, points + int(np.count_nonzero(self.begins[start:end]))


def rearranged(
    text: bytes, key: str, rate: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS
) -> tuple[int, str, int | None, int | None, bytes]:
    """Lines, form, code points of prefix and middle, and the new text.

    ``key`` decides the cuts and the form, so a document comes out the same in
    every run. Of 100 texts ``rate`` are rearranged, ``suffix_first`` of 100 of
    those with the suffix before the prefix (``spm``), the others after it (``psm``).
    Empty texts and texts that hold a mark stay ``plain``.
    """
    if not text:
        return 0, "plain", None, None, text
    tree = LineTree(text)
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, other, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    before, after, last = (mark.encode() for mark in marks)
    if chance % 100 >= rate or before in text or after in text or last in text:
        return tree.lines, "plain", None, None, text
    first, second = sorted((one % (tree.lines + 1), other % (tree.lines + 1)))
    (begin, points), (end, more) = tree.cut(first), tree.cut(second)
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    if order % 100 < suffix_first:
        return tree.lines, "spm", points, more - points, b"".join([after, suffix, before, prefix, last, middle])
    return tree.lines, "psm", points, more - points, b"".join([before, prefix, after, suffix, last, middle])


def fill_in_middle(
    docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """Rewrite every text of ``docs`` for fill-in-the-middle training.

    Reads ``doc_id, text``; other columns are ignored. Returns one row per row:
    ``doc_id, n`` (lines)``, form, prefix_chars, middle_chars, output``; see
    :func:`rearranged`. ``seed`` and doc_id decide the cuts. Null texts count as
    empty, null ids as an empty id; repeated rows give repeated results.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(start, DOCUMENTS)
                keys = part.column(0).cast(pa.string()).to_pylist()
                texts = part.column(1).cast(pa.binary()).to_pylist()
                rows = [
                    rearranged(text or b"", f"{seed}:{key or ''}", rate, suffix_first, marks)
                    for key, text in zip(keys, texts)
                ]
                n, form, prefix, middle, output = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string(), safe=False)],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rewrite, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


ship_with_tasks(__name__)
