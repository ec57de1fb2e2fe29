"""Finding benchmark passages in training documents with a positional inverted index.

The index lists, for every word that the benchmark uses, the documents and
positions where it occurs; each task writes the postings of its own documents.
A phrase is looked up from its rarest word: each posting of that word fixes
where the phrase would begin, and the postings of the second rarest word,
shifted by its offset, must agree. The few places left are confirmed word by
word on the documents. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.workspace import materialize, new_work_dir

#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Parts into which the postings of each word are dealt, so that a very common word is not left to one task.
PARTS = 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text in lower case; none for NULL."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def phrases_of(items: DataFrame, length: int, id_column: str, text_column: str) -> DataFrame:
    """Every run of ``length`` words of each item (an item of fewer, but some, is one run): ``item``, ``phrase``."""
    words = items.select(F.col(id_column).alias("item"), words_of(F.col(text_column)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.lit(length - 1), F.lit(1)))
    return words.select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.slice("words", F.col("start"), F.lit(length)).alias("phrase")
    )


def build_index(docs: DataFrame, terms: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store and return the postings (``term``, ``doc``, ``position`` from 0) of the words in ``terms``.

    Words outside ``terms`` are not stored, since no phrase asks for them. The postings stay with the task that
    read the document, so a frequent word is spread over all files.
    """
    tokens = docs.select(F.col(id_column).alias("doc"), F.posexplode(words_of(F.col(text_column))).alias("position", "term"))
    return materialize(tokens.join(terms.select("term").distinct(), "term"), folder, "postings")


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Places where the two rarest words of a phrase stand as in the phrase: ``doc``, ``start``, ``phrase``.

    With ``slop`` above 0 their distance may differ from the phrase's by that many words. A word that the
    phrase repeats serves once. Phrases with a word that the index lacks have no place.
    """
    distinct = phrases.select("phrase").distinct().withColumn("id", F.xxhash64("phrase"))
    frequency = index.groupBy("term").agg(F.count("*").alias("frequency"))
    terms = distinct.select("id", F.posexplode("phrase").alias("offset", "term"))
    ranked = (
        terms.groupBy("id", "term").agg(F.min("offset").alias("offset")).join(frequency, "term", "left")
        .groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
            F.coalesce("frequency", F.lit(0)).alias("frequency"), "term", "offset"))).alias("terms"))  # as long as a phrase
        .where("terms[0].frequency > 0")
        .select("id", F.col("terms")[0].alias("rare"), F.get("terms", F.lit(1)).alias("next"))
    )
    folder = new_work_dir(index.sparkSession, "phrases")
    ranked = materialize(ranked, folder, "ranked")  # its size is known from here on, and tells Spark how to join it
    wanted = ranked.select(F.explode(F.array("rare.term", "next.term")).alias("term")).where("term is not null").distinct()
    wanted = wanted.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    parted = index.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(PARTS)).cast("int"))
    postings = materialize(parted.join(wanted, ["term", "part"]).drop("part"), folder, "rare-postings")
    first = ranked.join(postings, F.col("rare.term") == F.col("term")).select(
        "id", "next", "doc", (F.col("position") - F.col("rare.offset")).alias("start"))
    second = postings.select(F.col("term").alias("near"), F.col("doc").alias("at"), F.col("position").alias("there"))
    expected = F.col("start") + F.col("next.offset")
    alone = first.where("next is null").select("id", "doc", "start")
    keys = (F.col("next.term") == F.col("near")) & F.col("doc").eqNullSafe(F.col("at"))
    if slop:
        both = first.join(second, keys & (F.abs(expected - F.col("there")) <= slop), "left_semi")
    else:
        both = first.join(second, keys & (expected == F.col("there")), "left_semi")
    places = both.select("id", "doc", "start").union(alone).distinct()  # rows that repeat a text give each place once
    return places.join(distinct, "id").select("doc", "start", "phrase")


def _holds(words: Column, start: Column, phrase: Column, slop: int) -> Column:
    if not slop:
        return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(phrase)) == phrase)
    begin = F.greatest(start - slop, F.lit(0))
    near = F.slice(words, begin + 1, start + F.size(phrase) + slop - begin)
    return F.size(F.array_except(phrase, near)) == 0


def find_contamination(
    docs: DataFrame, items: DataFrame, length: int = 10, slop: int = 0,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Mark the words of training documents that lie in a benchmark passage.

    A passage is a run of ``length`` words of an item, or a shorter item as a whole. It matches exactly,
    or with ``slop`` above 0, if all its words stand within ``slop`` words of its place, in any order.
    Returns a row for each row of ``docs``: its id, ``n_words``, ``n_hit`` (words inside a match) and
    ``items`` (ids of the matching items, sorted as strings).

    NULL and empty texts have no words and match nothing. Items that repeat a text all count. Each row is
    judged by its own text, also where its id is NULL or repeated. An item with a NULL id marks words but is not listed.
    """
    folder = new_work_dir(docs.sparkSession, "decontamination")
    phrases = materialize(phrases_of(items, length, item_column, item_text), folder, "phrases")
    # rows are told apart by a hash; should two share one, they are searched together and each is confirmed on its own text
    keyed = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("key"))
    index = build_index(keyed, phrases.select(F.explode("phrase").alias("term")), folder, "key", "text")
    owners = phrases.groupBy("phrase").agg(F.collect_set(F.col("item").cast("string")).alias("owners"))
    places = (
        find_phrases(index, phrases, slop).join(owners, "phrase")
        .groupBy("doc").agg(F.collect_list(F.struct("start", "phrase", "owners")).alias("places"))
    )
    joined = keyed.join(places, F.col("key") == F.col("doc"), "left")

    def confirmed(words: Column) -> Column:
        hits = F.filter(F.coalesce("places", F.array()), lambda p: _holds(words, p["start"], p["phrase"], slop))
        last = F.size(words) - 1
        covered = F.flatten(F.transform(hits, lambda p: F.sequence(
            F.greatest(p["start"] - slop, F.lit(0)), F.least(p["start"] + F.size(p["phrase"]) - 1 + slop, last))))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda p: p["owners"])))).alias("items"),
        )

    # the words are bound once, as the element of a one-element array
    result = F.transform(F.array(words_of(F.col("text"))), confirmed)[0]
    return joined.select(F.col("id").alias(id_column), result.alias("r")).select(id_column, "r.*")
