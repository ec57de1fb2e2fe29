"""Turning one dialogue into a training text for each of its speakers.

For every participant, the dialogue is written with that speaker as the
assistant and all others as named users. The mask covers what the assistant
says, so a model learns each part in turn and never the words of others.

A turn reads ``<|start|>role name<|message|>text<|end|>`` and a line break. Where a name
or text itself holds ``<|``, it is written ``<||``, so nobody can forge a turn, and ``parse`` gives back the dialogue exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURN = re.compile(r"<\|start\|>(assistant|user|system)(?: (.*?))?<\|message\|>(.*?)<\|end\|>\n", re.DOTALL)


def render(turns: list[tuple[str, str]], speaker: str, context: tuple[str, ...]) -> tuple[str, list[int], list[int]]:
    """The text of ``turns`` (speaker, text) as ``speaker`` sees it, and where the masked stretches begin and end."""
    text, at, begins, ends = [], 0, [], []
    for name, said in turns:
        own = name == speaker
        role = "assistant" if own else "system" if name in context else "user"
        head = f"<|start|>{role} {name.replace('<|', '<||')}<|message|>"
        body = said.replace("<|", "<||") + "<|end|>"
        if own:
            begins.append(at + len(head))
            ends.append(at + len(head) + len(body))
        text += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(text), begins, ends


def parse(text: str) -> list[tuple[str, str, str]]:
    """The turns of a rendered text: role, name, text."""
    return [(role, name.replace("<||", "<|"), said.replace("<||", "<|")) for role, name, said in _TURN.findall(text)]


def _rotate(context: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part = batch["part"][i].as_py()
                earlier = [t for t in batch["scene"][i].as_py() or [] if t["part"] < part]
                turns = [(t["speaker"], t["text"]) for t in earlier + batch["turns"][i].as_py()]
                others = sorted(batch["speakers"][i].as_py() or [])
                speakers = list(dict.fromkeys(name for name in [*(name for name, _ in turns), *others] if name not in context))
                if speakers:
                    texts, begins, ends = zip(*(render(turns, speaker, context) for speaker in speakers))
                    n = len(speakers)
                    lists = pa.list_(pa.int32())
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch["conversation"][i].as_py()] * n, batch["conversation"].type), pa.array([part] * n, pa.int64()),
                        pa.array(speakers, pa.string()), pa.array([len(turns)] * n, pa.int32()), pa.array(texts, pa.string()),
                        pa.array(begins, lists), pa.array(ends, lists),
                    ], ["conversation", "part", "speaker", "n_turns", "text", "mask_from", "mask_to"])

    return run


def rotate_perspectives(
    turns: DataFrame, context: tuple[str, ...] = ("system",), max_turns: int = 256,
    conversation_column: str = "conv_id", turn_column: str = "turn", speaker_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """A training text for each conversation and each of its speakers.

    Speakers named in ``context`` set the scene: they are shown to all and take no part of their own. A long
    conversation is cut into parts of ``max_turns`` turn numbers. Each part is written for all speakers of the
    conversation, and begins with what set the scene in earlier parts.
    Returns the conversation's id, ``part`` (from 0), ``speaker``, ``n_turns``, ``text``, and the characters to learn
    from as the arrays ``mask_from`` and ``mask_to`` (ends excluded).

    Turns go by number, NULL first; equal numbers by speaker and text. Exact repeats of a numbered turn are one turn sent again; turns
    without a number all count. A NULL speaker is
    called ``unknown``, a NULL text is empty, and rows with a NULL id form one conversation.
    """
    rows = turns.select(
        F.col(conversation_column).alias("conversation"), F.col(turn_column).cast("bigint").alias("turn"),
        F.coalesce(F.col(speaker_column).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    ).withColumn("part", F.coalesce(F.floor(F.col("turn") / max_turns), F.lit(0)))

    def in_order(turn: Column, wanted: Column) -> Column:
        numbered = F.col("turn").isNotNull()
        return F.sort_array(F.concat(F.collect_list(F.when(wanted & ~numbered, turn)), F.collect_set(F.when(wanted & numbered, turn))))

    parts = rows.groupBy("conversation", "part").agg(in_order(F.struct("turn", "speaker", "text"), F.lit(True)).alias("turns"))
    # only conversations of several parts need to know what the other parts hold
    long = rows.where("part != 0").select(F.col("conversation").alias("long")).distinct()
    sets_scene = F.col("speaker").isin(*context)
    whole = rows.join(long, F.col("conversation").eqNullSafe(F.col("long")), "left_semi").groupBy(F.col("conversation").alias("whole")).agg(
        in_order(F.struct("part", "turn", "speaker", "text"), sets_scene).alias("scene"),
        F.collect_set(F.when(~sets_scene, F.col("speaker"))).alias("speakers"))
    parts = parts.join(whole, F.col("conversation").eqNullSafe(F.col("whole")), "left")
    kind = rows.schema["conversation"].dataType.simpleString()
    return parts.select("conversation", "part", "turns", "scene", "speakers").mapInArrow(
        _rotate(context),
        f"conversation {kind}, part bigint, speaker string, n_turns int, text string, mask_from array<int>, mask_to array<int>",
    ).withColumnRenamed("conversation", conversation_column)
