"""Text expressions shared by the operators, all built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
# Everything between words: ASCII characters other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def one_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one blank; null becomes empty.

    Most texts only need their line feeds replaced, which a plain replace does
    far faster than a regular expression; the others get the expression.
    """
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("\n"), F.lit(" "))
    more = plain.contains("  ")
    for space in "\t\x0b\x0c\r":
        more = more | plain.contains(space)
    return F.when(more, F.regexp_replace(plain, SPACE, " ")).otherwise(plain)


def folded(text: Column) -> Column:
    """A form of ``text`` in which A-Z and a-z are the same and nothing else is.

    ``lower`` would also fold letters outside ASCII. Read as ISO-8859-1, every
    UTF-8 byte is one character, and lower-casing can only add 0x20 to the lead
    byte of a two-byte sequence. The number of bytes that follow still tells
    such a lead from the three- and four-byte leads it then looks like, so
    different texts stay different. The form serves comparison, not display.
    """
    return F.lower(F.decode(F.encode(text, "UTF-8"), "ISO-8859-1"))


def folded_words(text: Column) -> Column:
    """The words of ``text`` (digits, letters and all non-ASCII characters), folded.

    Null and texts without a word give an empty array.
    """
    words = F.split(folded(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)
    return F.filter(words, lambda word: word != "")
