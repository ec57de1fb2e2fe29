"""Dealing records into weighted shards by rendezvous hashing.

Every shard draws a pseudo-random score for every record key, and the record
goes to the shard with the best score. A key's shard depends on the key and the
shards alone, not on other records. A new shard wins some keys from all others
and moves nothing else; a removed one gives its keys to the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.running import with_total_before


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a key among ``len(weights)`` shards.

    A shard of twice the weight gets twice the keys; one of weight 0 gets none. NULL is a key like
    any other, so all NULL keys share a shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must be 0 or more, and at least one above 0")
    draws = []
    for i, weight in enumerate(weights):
        if weight > 0:
            # 52 bits of the hash as a number between 0 and 1; -ln(u) / w is least with a chance in proportion to w
            uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(i), key), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
            draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("score"), F.lit(i).alias("shard")))
    return F.least(*draws)["shard"] if len(draws) > 1 else draws[0]["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Give every record a shard and a slot in it.

    Returns for each row its id, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard``,
    and ``slot``: the positions 0, 1, 2... without gaps in the shard, in a fixed pseudo-random order.
    A NULL text counts as empty. Repeated rows go to one shard and get slots of their own.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_column), (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(F.col(id_column), weights).alias("shard"), F.lit(1).alias("_one"),
    )
    return with_total_before(rows, ["shard"], [id_column], "_one", "slot").drop("_one")
