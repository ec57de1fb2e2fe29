"""Grouping near-duplicate documents by MinHash.

A document is the set of its distinct runs of ``shingle`` words. One permutation
is hashed into bins, and the smallest element of each bin is the signature;
an empty bin borrows from a full one, chosen by a hash of its own that is the
same for all documents (optimal densification), so short texts compare as well
as long ones. Documents that agree in all bins of a band share a bucket.

Inside a bucket only stars are compared: each member with the bucket's centre,
not all pairs. Small bitmaps of the sets rule out most pairs before the sets are fetched. The centre is the member with the most company in all its buckets, which
in a family of edited copies is the text that the others derive from. A compared
pair is linked if its full sets are similar enough.

Members of buckets that still hold several components are then compared exactly. Put in order
of rarity, two similar sets share one of their first elements, so only documents that do are
paired. No document is left out for want of company.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.words import Words, chunks, mix, windows
from pitwall.operators.components import connected_components
from pitwall.workspace import materialize, new_work_dir

#: Two sets of similarity 0.8 agree in a band with a chance of 0.8**5, and miss all 40 bands once in 8 million cases.
BANDS, ROWS = 40, 5
BINS = BANDS * ROWS
#: Bits kept of an element's hash; the rest number the documents that are handled together.
BITS = np.uint64(48)
#: Bitmap of a set, 64 bits a column: each element flips one bit. Two sets differ in at least as many elements as their bitmaps in bits.
MARKS = ("mark0", "mark1", "mark2", "mark3")


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets of at most 65,536 texts: all elements, sorted within each text, and the bounds of the texts.

    Words count in lower case (A-Z). A text with fewer than ``length`` words is one shingle.
    """
    words = Words(texts, lower=True)
    owner = words.owner().astype(np.uint64)
    counts = words.counts()
    parts = []
    for n in range(1, length + 1):
        hashes, at = windows(words, n)
        if n < length:
            short = counts[owner[at].astype(np.int64)] == n
            hashes, at = hashes[short], at[short]
        parts.append(owner[at] << BITS | hashes >> (np.uint64(64) - BITS))
    keys = np.unique(np.concatenate(parts))
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << BITS)
    return keys & ((np.uint64(1) << BITS) - np.uint64(1)), bounds


def signatures(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The smallest element in each bin for each set; sets without elements get zeros."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    place = owner * BINS + ((elements * np.uint64(BINS)) >> BITS).astype(np.int64)
    first = np.ones(len(place), dtype=bool)
    first[1:] = place[1:] != place[:-1]
    full = np.zeros(n * BINS, dtype=bool)
    full[place[first]] = True
    out = np.zeros(n * BINS, dtype=np.uint64)
    out[place[first]] = elements[first]
    empty = np.flatnonzero(~full & np.repeat(np.diff(bounds) > 0, BINS))
    row, column = empty // BINS * BINS, (empty % BINS).astype(np.uint64)
    attempt = 0
    while len(empty):
        attempt += 1
        source = row + (mix(column * np.uint64(0x100000001B3) + np.uint64(attempt)) % np.uint64(BINS)).astype(np.int64)
        hit = full[source]
        out[empty[hit]] = out[source[hit]]
        empty, row, column = empty[~hit], row[~hit], column[~hit]
    return out.reshape(n, BINS)


def bitmaps(elements: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The columns ``MARKS`` of each set."""
    column, bit = (elements >> np.uint64(6)) % np.uint64(len(MARKS)), np.uint64(1) << (elements & np.uint64(63))
    out = []
    for i in range(len(MARKS)):
        flips = np.zeros(len(elements) + 1, dtype=np.uint64)
        np.bitwise_xor.accumulate(np.where(column == i, bit, np.uint64(0)), out=flips[1:])
        out.append(flips[bounds[1:]] ^ flips[bounds[:-1]])
    return out


def _may_be_similar(percent: int) -> Column:
    """Whether the sizes and bitmaps of a member and a centre leave room for enough shared elements."""
    differ = sum((F.bit_count(F.col(m).bitwiseXOR(F.col(f"centre_{m}"))) for m in MARKS), F.lit(0))
    return (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & (
        (100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("m")))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    for batch in batches:
        for at, part in chunks(batch["text"]):
            for start in range(0, len(part), 65_536):
                texts = part.slice(start, 65_536)
                yield batch.slice(at + start, len(texts)), texts


def _sign(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _slices(batches):
            elements, bounds = shingle_sets(texts, length)
            sums = np.zeros((2, len(elements) + 1), dtype=np.uint64)
            np.cumsum(mix(elements), out=sums[0, 1:])
            np.cumsum(mix(elements + np.uint64(1 << 50)), out=sums[1, 1:])
            whole = sums[:, bounds[1:]] - sums[:, bounds[:-1]]
            marks = bitmaps(elements, bounds)
            bands = np.full((len(texts), BANDS), np.arange(BANDS, dtype=np.uint64))
            values = signatures(elements, bounds).reshape(len(texts), BANDS, ROWS)
            for i in range(ROWS):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
            offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays([
                rows["id"], pa.array(np.diff(bounds)), pa.array(whole[0].view(np.int64)), pa.array(whole[1].view(np.int64)),
                pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
                *(pa.array(m.view(np.int64)) for m in marks),
            ], ["id", "n_shingles", "set_a", "set_b", "bands", *MARKS])

    return run


def _sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in _slices(batches):
            elements, bounds = shingle_sets(texts, length)
            small = np.ascontiguousarray(elements.view(np.uint16).reshape(-1, 4)[:, :3])  # 6 bytes hold 48 bits
            offsets = pa.py_buffer((bounds * 6).astype(np.int32))
            sets = pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, pa.py_buffer(small)])
            yield pa.RecordBatch.from_arrays([rows["id"], sets], ["id", "elements"])

    return run


def _elements(packed: pa.Scalar) -> np.ndarray:
    small = np.frombuffer(packed.as_buffer(), dtype=np.uint16).reshape(-1, 3)
    out = np.zeros((len(small), 4), dtype=np.uint16)
    out[:, :3] = small
    return out.view(np.uint64).ravel()


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, last, one = [], None, None
            for a, left, right in zip(batch["a"].to_pylist(), batch["left"], batch["right"]):
                if last != a:
                    last, one = a, _elements(left)
                other = _elements(right)
                both = np.sort(np.concatenate((one, other)))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each element of each set."""
    for batch in batches:
        for i in range(batch.num_rows):
            elements = _elements(batch["elements"][i])
            node = batch["node"].take(pa.array(np.full(len(elements), i)))
            yield pa.RecordBatch.from_arrays([node, pa.array(elements.view(np.int64))], ["node", "element"])


def _pairs_by_rare_elements(nodes: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """All pairs of ``nodes`` in different components that may be similar, as ``a`` and the smaller ``b``.

    Each set is put in order of rarity. If two sets are similar, their first common element stands so early in both
    that enough elements are left behind it; in the smaller set that is earlier still. Of an element's documents, those
    in its main component are not paired with each other, so a large group costs no more than its size.
    """
    kind = nodes.schema["node"].dataType.simpleString()
    elements = nodes.select("node").join(sets.withColumnRenamed("id", "node"), "node").mapInArrow(
        _spread, f"node {kind}, element bigint")
    elements = materialize(elements, folder, "elements")
    shared = elements.groupBy("element").agg(F.count("*").alias("frequency")).where("frequency > 1")
    own = Window.partitionBy("node")
    # elements of one document only come first and pair nobody, so they count but are not listed
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("frequency", "element")) - 1
    early = elements.join(shared, "element").join(nodes, "node").withColumn("place", place).where(
        100 * F.col("place") <= (100 - percent) * F.col("n")).drop("frequency")
    early = materialize(early, folder, "early-elements")
    main = early.groupBy("element", "component").agg(F.count("*").alias("size")).groupBy("element").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.count("*").alias("components")
    ).where("components > 1").drop("components")
    early = materialize(early.join(main, "element"), folder, "paired-elements")
    others = early.where("component != main").select(
        "element", F.col("node").alias("centre"), F.col("n").alias("m"), F.col("component").alias("other"),
        F.col("place").alias("there"), *(F.col(m).alias(f"centre_{m}") for m in MARKS))
    first = lambda place, size: (100 + percent) * F.col(place) <= (100 - percent) * F.col(size)
    enough = percent * (F.col("n") + F.col("m"))
    fits = (
        (F.col("component") != F.col("other")) & ((100 + percent) * (F.col("n") - F.col("place")) >= enough)
        & ((100 + percent) * (F.col("m") - F.col("there")) >= enough) & _may_be_similar(percent))
    smaller = early.where(first("place", "n")).join(others, "element").where(fits & (F.col("n") <= F.col("m")))
    larger = early.join(others.where(first("there", "m")), "element").where(fits & (F.col("n") > F.col("m")))
    return smaller.union(larger).select(F.least("node", "centre").alias("b"), F.greatest("node", "centre").alias("a")).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Put every document into the group that links of similar documents connect.

    Two documents are linked if their shingle sets share at least ``percent`` of their union.
    Returns a row for each row of ``docs``: its id, ``n_shingles``, ``component_id`` (the smallest id
    in its group, its own if it stands alone) and ``kept`` (true for that smallest id).

    A NULL or empty text has no shingles and is linked with nothing. Rows that share an id count as one
    document where their texts are alike, and their groups are joined otherwise. ``percent`` below 80 loses
    pairs, because the bands are laid out for 80 or more.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    signed = materialize(source.mapInArrow(
        _sign(shingle), f"id {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, "
        + ", ".join(f"{m} bigint" for m in MARKS)
    ), folder, "signatures")

    # documents of equal sets are linked; from here on the smallest id stands for all of them
    alike = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        *(F.first(m).alias(m) for m in MARKS))
    entries = alike.select("node", "n", *MARKS, F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("company")).where("company > 1")
    entries = materialize(entries.join(shared, "bucket"), folder, "buckets")
    company = entries.groupBy("node").agg(F.sum("company").alias("rank"))
    texts = source.join(company.select(F.col("node").alias("id")), "id", "left_semi")
    sets = materialize(texts.mapInArrow(_sets(shingle), f"id {kind}, elements binary"), folder, "sets").dropDuplicates(["id"])
    members = materialize(entries.join(company, "node").select("bucket", "node", "n", "rank", *MARKS), folder, "members")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        compared = (
            pairs.join(sets.select(F.col("id").alias("b"), F.col("elements").alias("right")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("elements").alias("left")), "a")
        )
        return materialize(compared.mapInArrow(_similar(percent), f"a {kind}, b {kind}"), folder, name)

    order = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("rank"), "node"))
    centres = members.withColumn("order", order).where("order = 1").select(
        "bucket", F.col("node").alias("centre"), F.col("n").alias("m"), *(F.col(m).alias(f"centre_{m}") for m in MARKS))
    stars = members.join(centres, "bucket").where((F.col("node") != F.col("centre")) & _may_be_similar(percent))
    links = linked(stars.select(F.least("node", "centre").alias("b"), F.greatest("node", "centre").alias("a")).distinct(), "stars")
    labels = materialize(connected_components(links, "a", "b"), folder, "star-labels")

    labelled = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = materialize(labelled, folder, "labelled")
    several = labelled.groupBy("bucket").agg(
        F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("bucket")
    rest = labelled.join(several, "bucket", "left_semi").select("node", "component", "n", *MARKS).distinct()
    found = linked(_pairs_by_rare_elements(materialize(rest, folder, "rest"), sets, percent, folder), "links")
    if not found.isEmpty():
        labels = materialize(connected_components(links.union(found), "a", "b"), folder, "labels")
    groups = alike.select("set_a", "set_b", "node").join(labels, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component"))
    out = signed.join(groups, ["set_a", "set_b"], "left").withColumn("component", F.coalesce("component", "id"))
    return out.select(
        F.col("id").alias(id_column), "n_shingles", F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("id")).alias("kept"),
    )
