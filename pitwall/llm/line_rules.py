"""Cleaning documents line by line, then dropping those that lose too much.

Every line must read like prose: it ends a sentence, is no navigation bar and no
boilerplate, and is not shouted, strewn with symbols or one word over and over. Lines that fail go; a document
stays if enough of its text does. The rules need no language but the one of the
boilerplate phrases. Everything runs inside the scan as column expressions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
#: Phrases of notices that sites put under any text.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "cookies to", "copyright", "enable javascript", "licensed under",
    "lorem ipsum", "privacy policy", "released under", "sign up for", "subscribe to", "terms of service", "terms of use",
)
#: The end of a sentence, with closing quotes or brackets behind it.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*(\s|$)"""
#: Separators of a navigation bar or table, shouts, and symbols at a word's end. A line with one of them in
#: every ``PROSE`` characters, or more, is not prose.
MARKS = r"\s[|›»•>/]\s|!!|[#*$%&|<>]{2}"
#: One word three times in a row, under the same limit.
STUTTER = r"(?<!\S)(\S+)\s\1\s\1(?!\S)"
PROSE = 60


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _any_phrase(text: Column) -> Column:
    lowered = F.lower(text)
    return bind(lowered, lambda x: reduce(or_, [F.contains(x, F.lit(phrase)) for phrase in BOILERPLATE]))


def _too_often(line: Column, mark: str) -> Column:
    return F.regexp_count(line, F.lit(mark)) * PROSE > F.char_length(line)


def line_fails(line: Column, suspect: Column) -> Column:
    """Whether a line breaks a rule. Blank lines do not. Only lines of a ``suspect`` text can break all but the first."""
    return ~F.rlike(line, F.lit(SENTENCE_END)) & (F.trim(line) != "") | suspect & (
        _too_often(line, MARKS) | _too_often(line, STUTTER) | _any_phrase(line)
    )


def repeated_words(words: Column, length: int = 5) -> Column:
    """How many words lie in runs of ``length`` words that the text has twice or more."""

    def marked(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(places, lambda runs: F.size(F.array_distinct(F.flatten(F.transform(
            F.filter(runs, lambda r, i: (
                F.get(runs, i - 1)["h"].eqNullSafe(r["h"]) | F.get(runs, i + 1)["h"].eqNullSafe(r["h"]))),
            lambda r: F.sequence(r["i"], r["i"] + F.lit(length - 1)),
        )))))

    def runs_of(singles: Column) -> Column:  # the last runs are cut short, each to a length of its own, so they equal no other
        return F.transform(singles, lambda h, i: F.xxhash64(h, *[F.get(singles, i + k) for k in range(1, length)]))

    hashes = bind(F.transform(words, lambda w: F.xxhash64(w)), runs_of)
    return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), marked(h)).otherwise(F.lit(0)))


def clean_lines(
    docs: DataFrame, min_left: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop failing lines, and reject documents of which less than ``min_left`` of the characters is left.

    Returns a row for each row of ``docs``: its id, ``cleaned_text``, ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in runs of five that the text has twice or more), ``base_failed`` (under ten words, or more than a
    fifth repeated) and ``kept`` (neither failed nor rejected).

    A NULL or empty text has no words and is not kept. Repeated rows are judged alike.
    """

    def judged(text: Column, counts: Column) -> Column:
        lines = F.split(text, "\n")
        worded = F.filter(lines, lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
        # the faults are sought once in the whole text, and line by line only where it has some
        suspect = F.rlike(text, F.lit(MARKS)) | F.rlike(text, F.lit(STUTTER)) | _any_phrase(text)
        return F.struct(
            counts.alias("words"),
            bind(suspect, lambda some: F.array_join(F.filter(lines, lambda x: ~line_fails(x, some)), "\n")).alias("cleaned_text"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            bind(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        )

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
        )

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column), F.char_length(text).alias("_chars"), bind(
        bind(F.array_remove(F.split(text, SPACES), ""), counted), lambda counts: judged(text, counts)).alias("_r"))
    failed = (F.col("_r.words.n_words") < 10) | (100 * F.col("_r.words.n_repeat_words") > 20 * F.col("_r.words.n_words"))
    return rows.select(
        id_column, "_r.cleaned_text", "_r.words.n_words", "_r.words.word_chars", "_r.n_symbols", "_r.n_dup_lines",
        "_r.words.n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.char_length("_r.cleaned_text") >= F.lit(min_left) * F.col("_chars"))).alias("kept"),
    )
