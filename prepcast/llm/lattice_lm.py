"""Scoring of documents by a unigram model over all subword segmentations.

An existing subword vocabulary gets its probabilities from the training texts.
The probability of a word is the sum over every way to cut it into pieces of the
vocabulary, found by a forward recursion; a word seen in training is one more
piece, itself. A text is the product of its words.
Words are scored once for the whole corpus, not once for each occurrence.
"""

from __future__ import annotations

import copy
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepcast.functions.shipping import ship_with_tasks
from prepcast.llm.tables import broadcast_object, stored

# Added to each word's count, and to each piece's.
SMOOTHING, PIECE_SMOOTHING = 0.1, 0.1
# Bytes of text whose words are listed together.
BLOCK_BYTES = 32 << 20
# Marks the start of a word in the vocabulary.
WORD_START = "▁"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: a row for each different word of a block and one for each document.

    Word rows have ``word, place, learned`` (occurrences in training documents);
    document rows have ``doc_id, places`` (32-bit places of its words) and ``learn``.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        names = ["block", "word", "place", "learned", "doc_id", "learn", "places"]
        for batch in batches:
            start = 0
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            while start < batch.num_rows:
                full = (sizes[start - 1] if start else 0) + BLOCK_BYTES
                end = max(start + 1, int(np.searchsorted(sizes, full, "right")))
                part = batch.slice(start, end - start)
                start = end
                texts = pc.ascii_lower(pc.fill_null(part.column(1), ""))
                words = pc.ascii_split_whitespace(texts)
                coded = words.flatten().dictionary_encode()
                places = coded.indices.to_numpy().astype("<i4")
                learn = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                owner = np.repeat(np.arange(len(part)), pc.list_value_length(words).to_numpy())
                real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
                if len(real):  # splitting leaves empty strings at a text's ends
                    keep = real[places]
                    places, owner = places[keep], owner[keep]
                learned = np.bincount(places[learn[owner]], minlength=len(coded.dictionary))
                vocabulary = np.flatnonzero(real)
                n = len(vocabulary)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, block)), coded.dictionary.take(pa.array(vocabulary)), pa.array(vocabulary),
                     pa.array(learned[vocabulary].astype(np.int64)), pa.nulls(n, part.column(0).type),
                     pa.nulls(n, pa.bool_()), pa.nulls(n, pa.binary())],
                    names,
                )
                ends = np.searchsorted(owner, np.arange(len(part) + 1))
                n = len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, block)), pa.nulls(n, pa.string()), pa.nulls(n, pa.int64()),
                     pa.nulls(n, pa.int64()), part.column(0), pa.array(learn),
                     pa.array([places[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    names,
                )
                block += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block long, word string, place long, learned long, doc_id {kind}, learn boolean, places binary"
    return docs.select("doc_id", "text", "learn").mapInArrow(split, schema)


def piece_counts(counts: DataFrame, model_bytes: bytes) -> dict[int, int]:
    """How often each piece stands in the training words, as the vocabulary's own tokenizer cuts them."""
    shared = counts.sparkSession.sparkContext.broadcast(model_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        total = np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            weights = batch.column(1).to_numpy()
            ids = model.encode(batch.column(0).to_pylist(), num_threads=1)
            flat = np.fromiter((i for piece in ids for i in piece), np.int64)
            total += np.bincount(flat, np.repeat(weights, [len(x) for x in ids]), len(total)).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    cuts = counts.where("learned > 0").select("word", "learned").mapInArrow(cut, "piece long, n long")
    return {row["piece"]: row["n"] for row in cuts.groupBy("piece").agg(F.sum("n").alias("n")).collect()}


class Lattice:
    """Probabilities of words under a unigram model over the pieces of a vocabulary."""

    def __init__(self, pieces: dict[str, float], byte_scores: np.ndarray):
        """``pieces``: natural log probability of each piece; ``byte_scores``: of the 256
        single bytes, which cover characters that are no piece."""
        self.byte_scores = byte_scores
        self.longest = max(map(len, pieces), default=1)
        names = list(pieces)
        hashes = np.array([self._hash(name) for name in names], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], np.array([pieces[n] for n in names])[order]

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for character in piece:
            value = (value * int(_FACTOR) + ord(character) + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    def _bytes_score(self, codes: np.ndarray) -> np.ndarray:
        """Score of each character as its UTF-8 bytes."""
        distinct, back = np.unique(codes, return_inverse=True)
        return np.array([self.byte_scores[list(chr(c).encode())].sum() for c in distinct.tolist()])[back]

    def _same_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of words of one length, and their characters, a column for each word."""
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes).tolist():
            mine = np.flatnonzero(sizes == size)
            most = max(1, 400_000 // (size + 1))
            for start in range(0, len(mine), most):
                some = mine[start : start + most]
                text = "".join([WORD_START + words[i] for i in some.tolist()])
                codes = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(some), size + 1)
                yield some, np.ascontiguousarray(codes.T)

    def _edges(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """``(begin, end, words, pieces)``: where pieces of the vocabulary stand, by begin."""
        length, n = codes.shape
        for begin in range(length):
            value = np.zeros(n, np.uint64)
            for end in range(begin + 1, min(begin + self.longest, length) + 1):
                value = value * _FACTOR + codes[end - 1].astype(np.uint64) + np.uint64(1)
                at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
                known = np.flatnonzero(self.hashes[at] == value)
                if len(known):
                    yield begin, end, known, at[known]

    def _forward(self, codes: np.ndarray, edges) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each start of the words, and of each character as bytes."""
        length, n = codes.shape
        reached = np.full((length + 1, n), -np.inf)
        reached[0] = 0
        single = self._bytes_score(codes.ravel()).reshape(codes.shape)
        done = 0  # bytes lead from each place once it has all its other ways in
        for begin, end, known, piece in edges:
            while done <= begin:
                reached[done + 1] = np.logaddexp(reached[done + 1], reached[done] + single[done])
                done += 1
            reached[end, known] = np.logaddexp(reached[end, known], reached[begin, known] + self.scores[piece])
        while done < length:
            reached[done + 1] = np.logaddexp(reached[done + 1], reached[done] + single[done])
            done += 1
        return reached, single

    def log_probability(self, words: list[str]) -> np.ndarray:
        """Natural log probability of each word, summed over its segmentations."""
        out = np.zeros(len(words))
        for some, codes in self._same_length(words):
            out[some] = self._forward(codes, self._edges(codes))[0][-1]
        return out

    def expected_counts(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, each taken ``weights`` times."""
        total = np.zeros(len(self.scores))
        for some, codes in self._same_length(words):
            edges = list(self._edges(codes))
            reached, single = self._forward(codes, edges)
            onward = np.full_like(reached, -np.inf)
            onward[-1] = np.log(weights[some]) - reached[-1]
            done = len(codes)
            for begin, end, known, piece in reversed(edges):
                while done > begin + 1:
                    done -= 1
                    onward[done] = np.logaddexp(onward[done], onward[done + 1] + single[done])
                way = self.scores[piece] + onward[end, known]
                total += np.bincount(piece, np.exp(reached[begin, known] + way), len(total))
                onward[begin, known] = np.logaddexp(onward[begin, known], way)
        return total


def first_lattice(counts: dict[int, int], model_bytes: bytes) -> Lattice:
    """The lattice of a SentencePiece vocabulary with probabilities from ``counts`` by piece."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    size = model.get_piece_size()
    n = np.array([counts.get(i, 0) for i in range(size)], float) + PIECE_SMOOTHING
    scores = np.log(n / n.sum())
    pieces, single = {}, np.full(256, scores.min())
    for i in range(size):
        if model.is_byte(i):
            single[int(model.id_to_piece(i)[3:-1], 16)] = scores[i]
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[model.id_to_piece(i)] = scores[i]
    return Lattice(pieces, single)


def refined(lattice: Lattice, counts: DataFrame) -> Lattice:
    """``lattice`` with the probabilities that its own segmentations of the training words give."""
    shared = broadcast_object(counts.sparkSession, lattice)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pickle.loads(shared.value)
        total = np.zeros(len(known.scores))
        for batch in batches:
            total += known.expected_counts(batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["piece", "n"])

    parts = counts.where("learned > 0").select("word", "learned").mapInArrow(expect, "piece long, n double")
    n = np.full(len(lattice.scores), PIECE_SMOOTHING)
    for row in parts.groupBy("piece").agg(F.sum("n").alias("n")).collect():
        n[row["piece"]] += row["n"]
    better = copy.copy(lattice)
    bytes_share = np.exp(lattice.byte_scores).sum()
    better.scores = np.log(n / n.sum() * (1 - bytes_share))
    return better


def score_documents(docs: DataFrame, model_bytes: bytes) -> DataFrame:
    """Score the whole text of every row of ``docs`` (``doc_id, text, learn``).

    ``model_bytes`` is the content of a SentencePiece file; only its vocabulary and
    segmentation are used. Words lie between ASCII white space, A-Z lower-cased, and
    each text closes with an end. Rows where ``learn`` holds train the model.

    Returns per row ``doc_id, learn, n_tokens`` (words and the end)``, n_known`` (seen in
    training)``, train_tokens, base_score`` (log10 probability with words as units,
    smoothed by their counts) and ``score`` (log10 probability over all
    segmentations). Null texts count as empty and hold only the end. Repeated rows
    are counted and scored one by one; other columns are ignored.

    Documents are kept as places in their block's word list, so what is shuffled
    is each block's different words, and no word is hot: it comes once per block.
    """
    spark = docs.sparkSession
    blocks = stored(_blocks(docs), "blocks")
    listed, texts = blocks.where("word is not null"), blocks.where("word is null")
    counts = stored(listed.groupBy("word").agg(F.sum("learned").alias("learned")), "words")
    seen = counts.agg(
        F.coalesce(F.sum("learned"), F.lit(0)).alias("n"),
        F.count(F.when(F.col("learned") > 0, 1)).alias("distinct"),
        F.count(F.when(F.col("learned") == 1, 1)).alias("once"),
    ).first()
    ends = texts.where("learn").count()
    tokens, distinct = seen["n"] + ends, seen["distinct"] + (ends > 0)
    divisor = float(np.log10(tokens + SMOOTHING * (distinct + 1)))
    lattice = refined(first_lattice(piece_counts(counts, model_bytes), model_bytes), counts)
    shared = broadcast_object(spark, lattice)
    # Words new to the model are as likely as words that training had once.
    new = (seen["once"] + 1) / (tokens + 2)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pickle.loads(shared.value)
        for batch in batches:
            cut = known.log_probability(batch.column(0).to_pylist()) + np.log(new)
            with np.errstate(divide="ignore"):
                whole = np.log(batch.column(1).to_numpy() / max(tokens, 1)) + np.log(1 - new)
            found = np.logaddexp(cut, whole) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], ["word", "learned", "lattice"])

    scored = counts.mapInArrow(weigh, "word string, learned long, lattice double")
    values = (
        listed.select("block", "place", "word")
        .join(scored, "word")
        .select(F.col("block").alias("of_block"), "place", F.log10(F.col("learned") + F.lit(SMOOTHING)).alias("base"),
                (F.col("learned") > 0).alias("known"), "lattice")
    )
    end_base = float(np.log10(ends + SMOOTHING))
    end_score = float(np.log10((1 - new) * max(ends, 1) / max(tokens, 1)))

    def add_up(own: pa.Table, found: pa.Table) -> pa.Table:
        place = found["place"].to_numpy()
        table = np.zeros((3, int(place.max()) + 1 if len(place) else 1))
        for row, name in enumerate(("base", "known", "lattice")):
            table[row, place] = found[name].to_numpy().astype(float)
        sums = []
        for places in own["places"]:
            at = np.frombuffer(places.as_buffer(), "<i4")
            base, known, total = table[:, at].sum(1)
            n = len(at) + 1
            sums.append((n, int(known) + (ends > 0), tokens, base + end_base - n * divisor, total + end_score))
        columns = list(zip(*sums)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.Table.from_arrays(
            [own["doc_id"], own["learn"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
            ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        texts.select("block", "doc_id", "learn", "places")
        .groupBy("block")
        .cogroup(values.groupBy("of_block"))
        .applyInArrow(
            add_up,
            f"doc_id {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


ship_with_tasks(__name__)
