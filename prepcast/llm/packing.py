"""Packing of tokenised documents into sequences along a Hilbert curve.

Documents become hashed token vectors, projected to a few dimensions. Sorting by
their place on a Hilbert curve puts similar documents next to each other, and
each range of the curve is cut into full sequences.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from prepcast.functions.shipping import ship_with_tasks
from prepcast.llm.tables import stored

# Dimensions of the curve and bits for each: keys stay below 2**40.
DIMENSIONS, BITS = 4, 10
# Buckets that token ids are hashed to, and the seed of their projection.
BUCKETS, SEED = 1 << 10, 7
# Words whose ids a task remembers.
REMEMBERED_WORDS = 500_000
# Letters outside ASCII that are one character in either case, and words of plain
# letters with ASCII marks around them. The apostrophe may join letters and the bar
# may belong to a special token, so words with either are left out.
ACCENTED = "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
_MARKS = r"([!-&(-/:-@\[-`{}~]*)"
PLAIN_WORD = re.compile(f"{_MARKS}([A-Za-z{ACCENTED}{ACCENTED.lower()}ß]+){_MARKS}")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells`` (points x dimensions, below 2**bits)."""
    axes = [axis.astype(np.int64) for axis in cells.T]
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations of each level, coarse to fine
        low = bit - 1
        for i, axis in enumerate(axes):
            inside = (axis & bit) != 0
            swap = np.where(inside, 0, (axes[0] ^ axis) & low)
            axes[i] = axis ^ swap
            axes[0] = np.where(inside, axes[0] ^ low, axes[0] ^ swap) if i else np.where(inside, axis ^ low, axis)
        bit >>= 1
    for i in range(1, len(axes)):  # Gray code
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        flip = np.where((axes[-1] & bit) != 0, flip ^ (bit - 1), flip)
        bit >>= 1
    key = np.zeros_like(flip)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> level) & 1)
    return key


def _plain_word_ids(tokenizer):
    """A function from a part of a plain word to its ids, or None.

    For letters or marks alone, a tokenizer that lower-cases text and splits marks
    from letters only has to merge bytes; its general path would spend most of its
    time on Unicode rules that leave such words as they are. None if the tokenizer
    works in another way.
    """
    from tokenizers import pre_tokenizers

    as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    bytes_of = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in ACCENTED.lower() + "ß"})
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None or any(map(PLAIN_WORD.fullmatch, special)):
        return None
    split = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str("(ÄbC?!"))
    if [part for part, _ in split] != ["(", "äbc".translate(bytes_of), "?!"]:
        return None
    merge = tokenizer.model.tokenize

    def ids(part: str) -> bytes:
        return array("I", [token.id for token in merge(part if part.isascii() else part.translate(bytes_of))]).tobytes()

    return ids


def _encoder(tokenizer_json: str, end_id: int):
    """A function from a text to its ids, with ``end_id`` last.

    The tokenizer never joins characters across white space, so each different
    word is encoded once and remembered.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    part_ids = _plain_word_ids(tokenizer)
    known: dict[str, bytes] = {}
    end = np.array([end_id], "<u4").tobytes()

    def ids_of_part(part: str) -> bytes:
        ids = known.get(part)
        if ids is None:
            ids = known[part] = part_ids(part)
        return ids

    def learn(words: set[str]) -> None:
        others = []
        for word in words:
            plain = PLAIN_WORD.fullmatch(word) if part_ids else None
            if plain is None:
                others.append(word)
                continue
            before, letters, after = plain.groups()
            ids = ids_of_part(letters.lower())
            if before or after:
                ids = ids_of_part(before) + ids + ids_of_part(after)
            known[word] = ids
        for start in range(0, len(others), 5_000):
            some = others[start : start + 5_000]
            for word, found in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                known[word] = np.array(found.ids, "<u4").tobytes()

    def encode(texts: list[str | None]) -> list[np.ndarray]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        learn(set(chain.from_iterable(split)).difference(known))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)) + end, "<u4") for words in split]

    return encode


def _projection() -> np.ndarray:
    return np.random.default_rng(SEED).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)


def _cells(documents: list[np.ndarray], projection: np.ndarray) -> np.ndarray:
    """Cell of each document: the projection of its token counts, of unit length, in 2**BITS steps.

    ``einsum`` keeps this small product in one thread: those of a matrix library
    would go on spinning while the next texts are encoded.
    """
    counts = np.stack([np.bincount(ids % BUCKETS, minlength=BUCKETS) for ids in documents]).astype(np.float32)
    places = np.einsum("db,bk->dk", counts, projection) / np.linalg.norm(counts, axis=1, keepdims=True)
    return np.minimum(((np.tanh(places / 2) + 1) / 2 * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)


def _curve_order(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """``doc_id, place, ids``: every document's ids and its place on the curve."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema["doc_id"].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, projection = _encoder(shared.value, end_id), _projection()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = encoder(part.column(1).to_pylist())
                places = hilbert_keys(_cells(ids, projection), BITS)
                small = all(int(x.max()) < 1 << 16 for x in ids)
                packed = [(x.astype("<u2") if small else x).tobytes() for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(places), pa.array([2 if small else 4] * len(ids), pa.int32()),
                     pa.array(packed, pa.binary())],
                    ["doc_id", "place", "id_bytes", "ids"],
                )

    schema = T.StructType(
        [T.StructField("doc_id", id_type), T.StructField("place", T.LongType()),
         T.StructField("id_bytes", T.IntegerType()), T.StructField("ids", T.BinaryType())]
    )
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _powers_of_two(n: int) -> list[int]:
    """``n`` as a sum of different powers of two, largest first."""
    return [1 << bit for bit in range(n.bit_length() - 1, -1, -1) if n >> bit & 1]


def _cut(pieces: list[tuple], lengths: list[int]) -> Iterator[list[tuple]]:
    """Cut ``(doc_id, start, ids, doc_tokens)`` pieces into runs of the given lengths."""
    rest = list(reversed(pieces))
    for length in lengths:
        run, room = [], length
        while room:
            doc_id, start, ids, total = rest.pop()
            if len(ids) > room:
                rest.append((doc_id, start + room, ids[room:], total))
                ids = ids[:room]
            run.append((doc_id, start, ids, total))
            room -= len(ids)
        yield run


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pack ``doc_id, text`` rows into sequences of ``length`` tokens.

    ``tokenizer_json`` is the content of a Hugging Face tokenizer file whose
    tokens do not cross white space; ``end_id`` closes each document. Null texts
    count as empty and still give ``end_id``. Other columns are ignored; repeated
    rows are packed one by one.

    Returns one row per piece of a document: ``doc_id, start, length, ids``
    (little-endian unsigned 32-bit)``, doc_tokens, sequence_id, offset``. Each
    token is in exactly one piece. Only the last sequences of a partition are
    shorter than ``length``: what is left there is cut into powers of two, so no
    sequence needs padding.

    A task holds one sequence at a time. Equal documents share a place on the
    curve and are told apart by id, so many copies still spread over partitions.
    """
    encoded = stored(_curve_order(docs, tokenizer_json, end_id), "packing")
    id_type = docs.schema["doc_id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        filled = 0
        done: list[tuple] = []

        def close(run: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, total in run:
                done.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def rows() -> pa.RecordBatch:
            columns = [pa.array(x, t) for x, t in zip(zip(*done), arrow_types)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        arrow_types = None
        for batch in batches:
            arrow_types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for i in range(batch.num_rows):
                width = batch.column(2)[i].as_py()
                ids = np.frombuffer(batch.column(3)[i].as_buffer(), f"<u{width}")
                doc_id, total, start = batch.column(0)[i].as_py(), len(ids), 0
                while start < total:
                    take = min(length - filled, total - start)
                    waiting.append((doc_id, start, ids[start : start + take], total))
                    start, filled = start + take, filled + take
                    if filled == length:
                        close(waiting)
                        waiting, filled = [], 0
                if len(done) >= 2_000:
                    yield rows()
        for run in _cut(waiting, _powers_of_two(filled)):
            close(run)
        if done:
            yield rows()

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [id_type, T.LongType(), T.LongType(), T.BinaryType(), T.LongType(), T.LongType(), T.LongType()]
    return (
        encoded.repartitionByRange("place", "doc_id")
        .sortWithinPartitions("place", "doc_id")
        .select("doc_id", "place", "id_bytes", "ids")
        .mapInArrow(pack, T.StructType([T.StructField(n, k) for n, k in zip(names, kinds)]))
    )


ship_with_tasks(__name__)
