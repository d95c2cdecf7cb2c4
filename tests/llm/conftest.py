"""Small made-up document tables with the odd rows every operator must handle."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

# "digest", "words", "row", "place" and the like are columns that operators use inside.
CLASHING = "doc_id long, text string, lang string, source string, digest string, words string, row int, fingerprint int"


def made_up_texts(n: int, seed: int = 5) -> list[str]:
    """Invented prose of 1 to 60 words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "tan", "ré", "süd", "pe", "on"]
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 3)))
    return [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts with nulls, blanks, copies up to white space, one very long text and a repeated row."""
    texts = made_up_texts(30)
    long = " ".join(made_up_texts(300, seed=6))
    rows = list(enumerate(texts))
    rows += [(40, None), (41, ""), (42, " \n\t "), (43, long), (44, texts[3]), (45, texts[3].replace(" ", "\n ")),
             (46, texts[3].upper()), (47, "... 123 !"), (48, texts[5] + " ka"), (None, texts[7]), (49, "Ünï\x0bcode É é")]
    rows += [(44, texts[3])]
    return spark.createDataFrame(
        [(i, t, "en" if i and i % 2 else None, "s", "x", "y", 1, 2) for i, t in rows], CLASHING
    ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], CLASHING)


@pytest.fixture(scope="session")
def odd_folder(odd_docs, tmp_path_factory):
    """A folder whose ``documents`` table has the odd texts, two of them over several lines."""
    folder = str(tmp_path_factory.mktemp("odd"))
    size = F.when(F.col("doc_id") != 41, F.length("text"))
    lined = odd_docs.withColumn("text", F.when(F.col("doc_id") % 7 == 0, F.replace("text", F.lit(" "), F.lit("\n"))).otherwise(F.col("text")))
    marked = odd_docs.where("doc_id = 1").withColumns({"doc_id": F.lit(60), "text": F.lit("<P> is a mark\nhere")})
    lined.unionByName(marked).withColumn("n_chars", size).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def empty_folder(no_docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    no_docs.withColumn("n_chars", F.length("text")).write.parquet(f"{folder}/documents.parquet")
    return folder
