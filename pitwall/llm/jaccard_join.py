"""Joining documents of similar word sets, exactly, by pivots in the metric space of their Jaccard distance.

1. A set is put in an order that is the same for all sets. Two similar sets share several of their first
   elements. Sets that share too few of these with all others together are similar to none and drop out, and
   the commonest elements are not needed to find the rest.
2. Of the sets that share an element, the one with the most company is their pivot. The sets around a pivot
   form its region. A set near several pivots is copied to each of their regions, so every similar
   pair lies in one.
3. Small regions are joined in one task by a matrix product of their sets. In a large one, every set's distance
   to the pivot is measured first. Those within the limit are linked through the pivot. By
   the triangle inequality, two similar sets are about equally far from the pivot, so the
   region is cut into rings, the rings into blocks, and only blocks of neighbouring rings meet.

Texts that share few words are all at distance 1 from each other, where no pivot tells them apart. That is why regions
grow from shared elements and not from all distances to chosen pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.near_duplicates import shingle_sets
from pitwall.llm.words import chunks, mix
from pitwall.operators.components import connected_components
from pitwall.workspace import materialize, new_work_dir

#: Sets that one side of a task's matrix product holds, about.
BLOCK = 512
#: Elements taken up at a time in a matrix product.
COLUMNS = 4096
#: Rings in the distance at which two sets are still similar.
RINGS = 4


def _read(batches: Iterator[pa.RecordBatch], length: int):
    """For slices of the rows: their ids, the sets' elements and bounds, and each set's hash."""
    for batch in batches:
        for at, part in chunks(batch["text"]):
            for start in range(0, len(part), 65_536):
                texts = part.slice(start, 65_536)
                elements, bounds = shingle_sets(texts, length)
                sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(elements + np.uint64(1)))))
                yield batch["id"].slice(at + start, len(texts)), elements, bounds, mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _describe(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, bounds, nodes in _read(batches, length):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nodes), pa.array(np.diff(bounds))], ["id", "node", "n"])

    return run


def least_common(n, percent: int):
    """The fewest elements that a set of ``n`` shares with any set similar to it."""
    return -(-percent * n // 100)


def _prefixes(length: int, percent: int):
    """The first elements of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, elements, bounds, nodes in _read(batches, length):
            _, first = np.unique(nodes, return_index=True)
            n = np.diff(bounds)[first]
            first, n = first[n > 0], n[n > 0]
            common = least_common(n, percent)
            size = n - common + 1 + n // 20
            at = np.repeat(bounds[first] - np.cumsum(size) + size, size) + np.arange(size.sum())
            yield pa.RecordBatch.from_arrays([
                pa.array(elements[at].view(np.int64)), pa.array(np.repeat(nodes[first], size)),
                pa.array(np.repeat(1 + common // 20, size).astype(np.int32)),
            ], ["element", "node", "need"])

    return run


def _sets(length: int):
    """Each set with its elements in six bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, elements, bounds, nodes in _read(batches, length):
            small = np.ascontiguousarray(elements.view(np.uint16).reshape(-1, 4)[:, :3])
            packed = pa.Array.from_buffers(pa.binary(), len(nodes), [None, pa.py_buffer((bounds * 6).astype(np.int32)), pa.py_buffer(small)])
            yield pa.RecordBatch.from_arrays([pa.array(nodes), packed], ["node", "elements"])

    return run


def _elements(packed: pa.Scalar) -> np.ndarray:
    small = np.frombuffer(packed.as_buffer(), dtype=np.uint16).reshape(-1, 3)
    out = np.zeros((len(small), 4), dtype=np.uint16)
    out[:, :3] = small
    return out.view(np.uint64).ravel()


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The Jaccard distance of each set from its region's pivot, and how many elements they share."""
    for batch in batches:
        shared, united, last, one = [], [], None, None
        for pivot, left, right in zip(batch["pivot"].to_pylist(), batch["left"], batch["right"]):
            if last != pivot:
                last, one = pivot, _elements(left)
            both = np.sort(np.concatenate((one, _elements(right))))
            shared.append(int((both[1:] == both[:-1]).sum()))
            united.append(len(both) - shared[-1])
        yield pa.RecordBatch.from_arrays(
            [batch["pivot"], batch["node"], pa.array(shared, pa.int64()), pa.array(united, pa.int64())], ["pivot", "node", "shared", "united"])


def shared_elements(elements: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many elements each two of ``n`` sets share, as a matrix."""
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    first = np.ones(len(elements), dtype=bool)
    first[1:] = elements[1:] != elements[:-1]
    column = np.cumsum(first) - 1
    several = np.bincount(column) > 1 if len(column) else np.empty(0, bool)
    keep = several[column]
    column, owner = (np.cumsum(several) - 1)[column[keep]], owner[keep]
    out = np.zeros((n, n), dtype=np.float32)  # exact below 2**24 shared elements
    for start in range(0, int(several.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((n, min(COLUMNS, int(several.sum()) - start)), dtype=np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        out += has @ has.T
    return out.astype(np.int64)


def _join(percent: int):
    """Links that connect the similar sets of one region, or of two blocks of it: each set with the least one it reaches."""

    def run(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        sets = [_elements(v) for chunk in table["elements"].chunks for v in chunk]
        size = np.array([len(v) for v in sets])
        shared = shared_elements(np.concatenate(sets), np.repeat(np.arange(len(sets)), size), len(sets))
        similar = 100 * shared >= percent * (size[:, None] + size - shared)
        np.fill_diagonal(similar, True)
        least = nodes
        while True:
            now = np.where(similar, least, np.iinfo(np.int64).max).min(axis=1)
            if (now == least).all():
                break
            least = now
        moved = least != nodes
        return pa.table({"node": pa.array(nodes[moved]), "other": pa.array(least[moved])})

    return run


def _regions(docs: DataFrame, shingle: int, percent: int, folder: str) -> DataFrame:
    """The sets around each pivot: ``pivot`` and ``node``. Every two similar sets share a region."""
    first = docs.mapInArrow(_prefixes(shingle, percent), "element bigint, node bigint, need int")
    together, own = Window.partitionBy("element"), Window.partitionBy("node")
    shared = materialize(
        first.withColumns({"low": F.min("node").over(together), "high": F.max("node").over(together), "frequency": F.count("*").over(together)})
        .where("low < high").select("element", "node", "need", "frequency").distinct(), folder, "shared")
    # two similar sets share at least ``need`` of these elements, so one of the rarest is among them
    place = F.row_number().over(own.orderBy("frequency", "element"))
    rare = shared.withColumns({"size": F.count("*").over(own), "place": place}).where("size >= need and place <= size - need + 1")
    company = materialize(
        rare.withColumn("company", F.count("*").over(together)).where("company > 1").select("element", "node", "company"), folder, "company")
    rank = company.groupBy("node").agg(F.sum("company").alias("rank"))
    pivots = company.join(rank, "node").groupBy("element").agg(F.max_by("node", F.struct("rank", "node")).alias("pivot"))
    return materialize(company.join(pivots, "element").select("pivot", "node").distinct(), folder, "regions")


def _large_regions(regions: DataFrame, sets: DataFrame, percent: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The links to the pivots of large regions, and which sets have yet to meet: ``pivot``, ``pair``, ``node``."""
    measured = materialize(
        regions.join(sets.withColumnRenamed("elements", "right"), "node")
        .join(sets.select(F.col("node").alias("pivot"), F.col("elements").alias("left")), "pivot")
        .select("pivot", "node", "left", "right").mapInArrow(_distances, "pivot bigint, node bigint, shared bigint, united bigint"),
        folder, "distances")
    near = F.expr(f"100 * shared >= {percent} * united")
    ring = F.floor((1 - F.col("shared") / F.col("united")) * (100 * RINGS / (100 - percent))) if percent < 100 else F.lit(0)
    placed = measured.select("pivot", "node", near.alias("near"), ring.cast("int").alias("ring"))
    blocks = placed.groupBy("pivot", "near", "ring").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = placed.join(blocks, ["pivot", "near", "ring"]).select(
        "pivot", "node", F.struct("near", "ring", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("part")).alias("block"))
    dealt = materialize(dealt, folder, "blocks")
    one = dealt.select("pivot", "block").distinct()
    pairs = one.join(one.withColumnRenamed("block", "other"), "pivot").where(
        (F.col("block") <= F.col("other")) & (F.abs(F.col("block.ring") - F.col("other.ring")) <= RINGS + 1)
        & ~(F.col("block.near") & F.col("other.near")))  # those near the pivot are linked through it
    pairs = pairs.select("pivot", F.struct("block", "other").alias("pair"))
    sides = pairs.select("pivot", "pair", F.explode(F.array_distinct(F.array("pair.block", "pair.other"))).alias("block"))
    links = measured.where(near & (F.col("pivot") != F.col("node"))).select("node", F.col("pivot").alias("other"))
    return links, sides.join(dealt, ["pivot", "block"]).select("pivot", F.xxhash64("pair").alias("pair"), "node")


def jaccard_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Put every document into the group that links of similar documents connect.

    A document is the set of its runs of ``shingle`` words in lower case (A-Z); a text of fewer words is one run.
    Two documents are linked if their sets share at least ``percent`` of their union. Returns a row for each row of
    ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id in its group, its own if it stands alone.

    A NULL or empty text has no runs and is linked with nothing. Each row is a document of its own, so rows
    may share an id or have none; a group without any id has a NULL ``component_id``. No link is missed, except that
    elements are told apart by 48-bit and sets by 64-bit hashes. Many texts that are all just too far apart to be linked are
    compared with each other, in blocks.
    """
    folder = new_work_dir(docs.sparkSession, "jaccard-join")
    source = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("text")).alias("id"),
                         F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    described = materialize(source.mapInArrow(_describe(shingle), f"id {kind}, node bigint, n_shingles bigint"), folder, "described")
    regions = _regions(source, shingle, percent, folder)

    needed = described.join(regions.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("id").alias("id"))
    sets = source.join(needed.select("id"), "id", "left_semi").mapInArrow(_sets(shingle), "node bigint, elements binary")
    sets = materialize(sets.dropDuplicates(["node"]), folder, "sets")
    large = regions.groupBy("pivot").count().where(F.col("count") > BLOCK).select("pivot")
    links, meetings = _large_regions(regions.join(large, "pivot", "left_semi"), sets, percent, folder)
    meetings = meetings.union(regions.join(large, "pivot", "left_anti").select("pivot", F.lit(0).cast("bigint"), "node"))
    found = meetings.join(sets, "node").groupBy("pivot", "pair").applyInArrow(_join(percent), "node bigint, other bigint")
    links = materialize(links.union(found), folder, "links")

    labels = connected_components(links, "node", "other")
    groups = described.where("n_shingles > 0").groupBy("node").agg(F.min("id.id").alias("least")).join(labels, "node", "left")
    groups = groups.withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return described.join(groups.join(least, "component").select("node", "component_id"), "node", "left").select(
        F.col("id.id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id.id")).alias("component_id"))
