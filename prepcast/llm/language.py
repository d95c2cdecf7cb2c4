"""Language identification with a linear-chain conditional random field over words.

Each word is scored by hashed features: its character n-grams, those at its
edges (affixes) and the whole word (lexicon). Learned transitions link
neighbouring words, and forward-backward gives each word's language, so a text
that switches language is labelled word by word.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prepcast.functions.shipping import ship_with_tasks
from prepcast.llm.tables import broadcast_object

UNKNOWN = "und"
# Hashed features, characters of a gram, and characters scored at a time.
FEATURES, GRAMS, CHUNK_CHARS = 1 << 17, (2, 3, 4), 1_000_000
# Labelled documents used per language (about), characters of each, and passes over them.
SAMPLE_DOCS, SAMPLE_CHARS, PASSES = 100, 200_000, 20
# Least share of a document's letters in one language for the document to be in that language.
LEAST_SHARE = 0.4
# Shortest and longest run of one language in the switching text trained on,
# and runs in a sequence.
SHORT_RUN, LONG_RUN, RUNS = 4, 60, 8


@dataclass
class Words:
    """The words of some texts as arrays."""

    grams: list[np.ndarray]  # for each n, a feature for each character; 0 is none
    lexicon: np.ndarray  # a feature for each word
    bounds: np.ndarray  # begin (with the edge before it) and end of each word
    text: np.ndarray  # the text each word is in
    letters: np.ndarray  # letters of each word


def letter_table() -> np.ndarray:
    """Whether each Unicode character is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def _feature(value: np.ndarray, kind: int) -> np.ndarray:
    mixed = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * kind)
    return (mixed >> np.uint64(40)).astype(np.int64) % (FEATURES - 1) + 1


def split_words(texts: list[str], letters: np.ndarray) -> Words:
    """The words of ``texts``: runs of letters, lower-cased."""
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer("  ".join(["", *lowered, ""]).encode("utf-32-le"), "<u4")
    inside = letters[codes]
    codes = np.where(inside, codes, 0).astype(np.uint64)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    size = end - begin
    grams = []
    for n in GRAMS:
        value, valid = codes.copy(), np.ones(len(codes), bool)
        for i in range(1, n):
            value[:-i] = value[:-i] * np.uint64(0x9E3779B97F4A7C15) + codes[i:]
            if i < n - 1:  # only the first and last character may lie outside the word
                valid[:-i] &= inside[i:]
        grams.append(np.where(valid, _feature(value, n), 0))
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    factors = np.random.default_rng(1).integers(1, 1 << 63, 64, np.uint64) | np.uint64(1)
    spread = codes[inside] * factors[np.minimum(place, 63)]
    whole = np.add.reduceat(spread, first) if len(first) else np.zeros(0, np.uint64)
    starts = np.cumsum([2, *(len(text) + 2 for text in lowered)])
    return Words(
        grams,
        _feature(whole, 1),
        np.stack([begin - 1, end], 1).ravel(),
        np.searchsorted(starts, begin, "right") - 1,
        size,
    )


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Score of each word (rows) for each language, without its neighbours."""
    if not len(words.lexicon):
        return np.zeros((0, weights.shape[1]))
    by_character = weights[words.grams[0]]
    for gram in words.grams[1:]:
        by_character += weights[gram]
    return (np.add.reduceat(by_character, words.bounds)[::2] + weights[words.lexicon]).astype(float)


def forward_backward(scores: np.ndarray, first: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each language for each word, and expected counts of language pairs.

    ``first`` marks words that start a sequence; ``links`` are the transition
    scores. The words are dealt into columns worked on side by side: the product
    of its step matrices carries each column's effect over to the next.
    """
    n, k = scores.shape
    steps = max(1, int(np.sqrt(n)))
    columns = -(-n // steps)
    emit = np.ones((columns * steps, k))
    emit[:n] = np.exp(scores - scores.max(1, keepdims=True)) + 1e-30
    start = np.ones(columns * steps, bool)
    start[:n] = first
    emit = np.ascontiguousarray(emit.reshape(columns, steps, k).transpose(1, 0, 2))
    start = np.ascontiguousarray(start.reshape(columns, steps).T)
    move = np.exp(links - links.max())
    through = np.tile(np.eye(k), (columns, 1, 1))
    for s in range(steps):
        restart = start[s][:, None, None]
        through = np.where(restart, through.sum(2, keepdims=True), through @ move) * emit[s][:, None, :]
        through /= through.sum((1, 2), keepdims=True)
    enter, leave = np.ones((columns, k)), np.ones((columns, k))
    for c in range(1, columns):
        enter[c] = enter[c - 1] @ through[c - 1]
        enter[c] /= enter[c].sum()
    for c in range(columns - 1, 0, -1):
        leave[c - 1] = through[c] @ leave[c]
        leave[c - 1] /= leave[c - 1].sum()
    ahead, behind = np.empty_like(emit), np.empty_like(emit)
    state = enter
    for s in range(steps):
        state = np.where(start[s][:, None], state.sum(1, keepdims=True), state @ move) * emit[s]
        state /= state.sum(1, keepdims=True)
        ahead[s] = state
    state = leave
    for s in range(steps - 1, -1, -1):
        behind[s] = state
        state = state * emit[s]
        state = np.where(start[s][:, None], state.sum(1, keepdims=True), state @ move.T)
        state /= state.sum(1, keepdims=True)
    flat = lambda x: x.transpose(1, 0, 2).reshape(-1, k)[:n]
    ahead, behind, emit = flat(ahead), flat(behind), flat(emit)
    chance = ahead * behind
    chance /= chance.sum(1, keepdims=True)
    later = emit[1:] * behind[1:]
    weight = np.where(first[1:], 0, 1 / ((ahead[:-1] @ move) * later).sum(1))
    return chance, move * ((ahead[:-1] * weight[:, None]).T @ later)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    links: np.ndarray

    def letters_in(self, texts: list[str], letters: np.ndarray) -> np.ndarray:
        """For each text (rows) the letters expected to be in each language."""
        words = split_words(texts, letters)
        found = np.zeros((len(texts), len(self.languages)))
        if len(words.text):
            first = np.diff(words.text, prepend=-1) != 0
            chance, _ = forward_backward(word_scores(words, self.weights), first, self.links)
            for k in range(len(self.languages)):
                found[:, k] = np.bincount(words.text, chance[:, k] * words.letters, len(texts))
        return found

    def predict(self, texts: list[str], letters: np.ndarray, chunk: int = CHUNK_CHARS) -> tuple[list[str], np.ndarray]:
        """Language of each text and the share of its letters expected to be in it.

        About ``chunk`` characters are scored at a time. A longer text is cut at
        white space; each part then starts without a language before it.
        """
        parts = [(i, part) for i, text in enumerate(texts) for part in cut_text(text, chunk)]
        found = np.zeros((len(texts), len(self.languages)))
        start = 0
        while start < len(parts):
            end, size = start + 1, len(parts[start][1])
            while end < len(parts) and size + len(parts[end][1]) <= chunk:
                size += len(parts[end][1])
                end += 1
            some = parts[start:end]
            np.add.at(found, [i for i, _ in some], self.letters_in([part for _, part in some], letters))
            start = end
        share = found / np.maximum(found.sum(1, keepdims=True), 1)
        best = share.argmax(1)
        score = share[np.arange(len(texts)), best]
        return [self.languages[b] if s > 0 else UNKNOWN for b, s in zip(best, score)], np.minimum(score, 1)


def cut_text(text: str, chunk: int) -> Iterator[str]:
    """``text`` in parts of at most ``chunk`` characters, cut at a blank where there is one."""
    start = 0
    while len(text) - start > chunk:
        end = max(text.rfind(" ", start + 1, start + chunk), text.rfind("\n", start + 1, start + chunk))
        end = end if end > start else start + chunk
        yield text[start:end]
        start = end
    yield text[start:]


def train(texts: list[str], labels: list[str], passes: int = PASSES, seed: int = 3) -> LanguageModel:
    """Fit the field to labelled texts by gradient steps on its likelihood.

    The texts are cut into runs of words and strung together across languages,
    so the transitions are learned from text that switches.
    """
    languages = sorted(set(labels))
    k = len(languages)
    words = split_words(texts, letter_table())
    label = np.array([languages.index(x) for x in labels])[words.text]
    rng = np.random.default_rng(seed)
    cuts = np.cumsum(rng.integers(SHORT_RUN, LONG_RUN + 1, 2 * len(label) // SHORT_RUN + 1))
    cuts = np.union1d(cuts[cuts < len(label)], np.flatnonzero(np.diff(words.text)) + 1)
    runs = np.split(np.arange(len(label)), cuts)
    runs = [runs[i] for i in rng.permutation(len(runs))]
    order = np.concatenate(runs)
    first = np.zeros(len(order), bool)
    first[np.cumsum([0, *map(len, runs)])[:-1:RUNS]] = True
    truth = np.eye(k)[label[order]]
    pairs = truth[:-1].T @ (truth[1:] * ~first[1:, None])

    begin, end = words.bounds[::2], words.bounds[1::2]
    size = end - begin
    characters = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)
    owner = np.repeat(np.arange(len(size)), size)
    weights, links = np.zeros((FEATURES, k), np.float32), np.zeros((k, k))
    seen, seen_links = np.full((FEATURES, k), 1e-6), np.full((k, k), 1e-6)
    for _ in range(passes):
        chance, expected = forward_backward(word_scores(words, weights)[order], first, links)
        miss = np.empty_like(chance)
        miss[order] = (truth - chance) / len(order)
        slope = np.empty((FEATURES, k))
        for j in range(k):
            slope[:, j] = np.bincount(words.lexicon, miss[:, j], FEATURES)
            for gram in words.grams:
                slope[:, j] += np.bincount(gram[characters], miss[owner, j], FEATURES)
        slope[0] = 0
        slope -= 1e-7 * weights
        seen += slope**2
        weights += (0.3 * slope / np.sqrt(seen)).astype(np.float32)
        slope = (pairs - expected) / len(order)
        seen_links += slope**2
        links += 0.3 * slope / np.sqrt(seen_links)
    return LanguageModel(languages, weights, links)


def train_language_model(docs: DataFrame, learn: Column, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Fit on about ``sample_docs`` documents of each language among the rows where ``learn`` holds.

    The documents are drawn by a hash of their id and text, so the sample stays as
    large whatever the table's size. At most twice as many rows as wanted in all,
    and SAMPLE_CHARS characters of each, reach the driver, however often rows repeat.
    Rows without text or ``lang`` are left out; without any labelled row there is no model.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    counts = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    hashed = F.xxhash64("doc_id", "text")
    ticket = F.pmod(hashed, F.lit(1 << 30)) / (1 << 30)
    drawn = F.lit(False)
    for lang, n in counts.items():
        drawn = drawn | ((F.col("lang") == lang) & (ticket < sample_docs / n))
    sample = labelled.where(drawn).select(F.left("text", F.lit(SAMPLE_CHARS)).alias("text"), "lang", hashed.alias("order"))
    rows = sample.orderBy("order", "lang").limit(2 * sample_docs * len(counts)).collect()
    return train([row["text"] for row in rows], [row["lang"] for row in rows]) if rows else None


def language_of(spark: SparkSession, model: LanguageModel | None):
    """A column function: the ``lang_pred`` and ``score`` of a whole text.

    ``score`` is the share of the letters expected to be in that language. Null
    texts and texts without a letter get ``und`` and 0, as does every text if there
    is no model.
    """
    shared = broadcast_object(spark, model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters, known = letter_table(), pickle.loads(shared.value)
        for batch in batches:
            texts = [text or "" for text in batch]
            langs, score = known.predict(texts, letters) if known else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
            yield pd.DataFrame({"lang_pred": langs, "score": score})

    return F.pandas_udf(predict, "lang_pred string, score double")


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``; only ``doc_id`` and ``text`` are read."""
    found = docs.select("doc_id", language_of(docs.sparkSession, model)("text").alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def in_one_language(
    docs: DataFrame, model: LanguageModel | None, languages: list[str] | None = None, least_share: float = LEAST_SHARE
) -> DataFrame:
    """The rows of ``docs`` with at least ``least_share`` of their letters in one of ``languages`` (default: all known).

    Without a model every text with a letter stays.
    """
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(docs.sparkSession, model)("text")
    wanted = [name for name in model.languages if languages is None or name in languages]
    return docs.withColumn("__found", found).where(
        F.col("__found.lang_pred").isin(wanted) & (F.col("__found.score") >= least_share)).drop("__found")


ship_with_tasks(__name__)
