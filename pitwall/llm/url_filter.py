"""Deciding by its URL whether a page is worth reading.

Listed rules come first. For all other URLs, names that run words together are
split first: of all ways to cut a name into words, the most probable under the corpus's word
counts wins (Viterbi over single words). A naive Bayes model then weighs the words of host and
path. It learns from the URLs themselves: those with a word from a short seed list stand for
unwanted pages, and the words that keep them company count against a page too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.workspace import materialize, new_work_dir

#: Words that mark a page as gambling, adult, drug or other spam.
UNWANTED = (
    "adult", "bets", "betting", "casino", "escort", "jackpot", "keygen", "lottery", "nude", "payday", "pills",
    "poker", "porn", "replica", "sex", "spam", "viagra", "warez", "xxx",
)
#: No dictionary word is longer.
LONGEST = 24


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path, both empty if there is no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url.cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(whole, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(whole, parts, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does.

    A rule (``allow`` or ``block``, ``host/path``) fits its host and all subdomains, for paths that start with its
    path. The rules become part of the expression, so they may number some hundreds.
    """
    result = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        result = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(result)
    return result


def word_counts(texts: DataFrame, text_column: str) -> DataFrame:
    """How often each word of letters occurs in some texts, markup left out: ``word``, ``count``."""
    plain = F.regexp_replace(F.lower(F.col(text_column)), r"<[^>]*>", " ")
    return (
        texts.select(F.explode(F.split(plain, r"[^\p{L}]+")).alias("word")).where(F.length("word").between(1, LONGEST))
        .groupBy("word").agg(F.count("*").alias("count"))
    )


def split_name(name: str, known: dict[str, int], total: int) -> list[str]:
    """The most probable words that make up ``name``; unknown words cost more with each letter."""
    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST), end):
            word = name[start:end]
            count = known.get(word)
            cost = math.log(count / total) if count else math.log(10 / max(total, 1)) - len(word) * math.log(10)
            options.append((best[start] + cost, start))
        score, start = max(options)
        best.append(score)
        cut.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[cut[end] : end])
        end = cut[end]
    return words[::-1]


def _split_names(total: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["name"].to_pylist(), batch["found"].to_pylist())
            words = [split_name(name, {f["word"]: f["count"] for f in found}, total) for name, found in rows]
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return run


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Cut each distinct ``name`` into ``words``.

    Every piece of a name is looked up by a join, so the dictionary can be of any size; a name brings back as
    many counts as it has pieces.
    """
    total = counts.agg(F.sum("count")).first()[0] or 1
    length = F.length("name")
    pieces = names.select("name", F.explode(F.sequence(F.lit(1), length)).alias("start")).select(
        "name", F.explode(F.transform(
            F.sequence(F.lit(1), F.least(F.lit(LONGEST), length - F.col("start") + 1)),
            lambda n: F.substring(F.col("name"), F.col("start"), n))).alias("word")).distinct()
    found = pieces.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "count")).alias("found"))
    return names.join(found, "name", "left").withColumn(
        "found", F.coalesce("found", F.array().cast("array<struct<word: string, count: bigint>>"))
    ).mapInArrow(_split_names(total), "name string, words array<string>")


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], counts: DataFrame, unwanted: Sequence[str] = UNWANTED,
    id_column: str = "page_id", url_column: str = "url",
) -> DataFrame:
    """Allow or block every URL.

    ``counts`` has the words (``word``, ``count``) that names are cut into. Returns a row for each row of ``pages``: its id,
    ``host``, ``path``, ``rule`` (the longest that fits, else NULL), ``verdict`` and ``log_odds`` (above 0 the words speak for
    blocking; NULL where a rule decides). URLs that are NULL or lack ``://`` have an empty host and path. Without words in
    host and path, or any unwanted URL to learn from, a page is allowed.
    """
    folder = new_work_dir(pages.sparkSession, "urls")
    host, path = host_and_path(F.col(url_column))
    split = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    split = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    # URLs that differ in digits and marks only have the same words and are judged once
    split = split.withColumn("key", F.concat_ws(" ", F.array_remove(F.split(F.lower(F.concat("host", "path")), r"[^\p{L}]+"), "")))
    keys = materialize(split.groupBy("key").agg(F.count("*").alias("urls")), folder, "keys")
    named = keys.where("key != ''").select("key", "urls", F.explode(F.split("key", " ")).alias("name"))
    names = split_names(named.select("name").distinct(), counts)
    words = materialize(
        named.join(names, "name").select("key", "urls", F.explode("words").alias("word")), folder, "words")
    marked = words.groupBy("key").agg(F.max(F.col("word").isin(*unwanted)).alias("bad"))
    model = words.join(marked, "key").groupBy("word").agg(
        F.sum(F.when(F.col("bad"), F.col("urls")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("bad"), 0).otherwise(F.col("urls"))).alias("good"),
    )
    model = materialize(model, folder, "model")
    sums = model.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    bad, good, size = (x or 0 for x in sums)
    share = keys.join(marked, "key", "left").agg(
        F.sum(F.when(F.col("bad"), F.col("urls"))), F.sum("urls")).first()
    prior = math.log(((share[0] or 0) + 1) / ((share[1] or 0) - (share[0] or 0) + 1))
    weight = F.log((F.col("bad") + 1) / F.lit(bad + size + 1)) - F.log((F.col("good") + 1) / F.lit(good + size + 1))
    odds = words.join(model.select("word", weight.alias("weight")), "word").groupBy("key").agg(
        (F.sum("weight") + F.lit(prior)).alias("log_odds"))
    judged = split.join(odds, "key", "left")
    blocked = (F.lit(bad > 0)) & (F.coalesce("log_odds", F.lit(0.0)) > 0)
    return judged.select(
        id_column, "host", "path", "rule.rule",
        F.coalesce("rule.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("log_odds")).alias("log_odds"),
    )
