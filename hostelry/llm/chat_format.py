"""Conversations as training text with a loss mask, and back."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chat_template import compile_template, unescape

# one turn: "### role: text </turn>"; control strings inside role and text carry a backslash
TURNS = """{% for message in messages %}### {{ message.role | escape(':') }}: {% if message.role == 'assistant' %}\
{% generation %}{{ message.text | escape }}{% endgeneration %}{% else %}{{ message.text | escape }}{% endif %} </turn>
{% endfor %}"""
TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\ ]++|\\.|(?! </turn>\n) )*+) </turn>\n", re.DOTALL)
FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start:int,end:int>>"
READ = "conv_id long, formatted string, turns array<struct<role:string,text:string>>, loss string"


def format_conversations(conversations: DataFrame, template: str = TURNS) -> DataFrame:
    """(conv_id, formatted, loss_spans) of each conversation, from rows (conv_id, turn, role, text).

    Turns follow their number, a null one first; equal numbers follow role and text, and repeated rows are
    turns of their own. Null roles and texts are empty. Rows without a conv_id form one conversation. A template
    sees `messages`, and spans count code points. Only one conversation is held at a time.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        rows = (row for batch in batches for row in batch.to_pylist())
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for conv_id, turns in groupby(rows, lambda row: row["conv_id"]):
            text, spans = write(messages=[{"role": t["role"] or "", "text": t["text"] or ""} for t in turns])
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array([text]), pa.array([[{"start": a, "end": b} for a, b in spans]], kind)],
                ["conv_id", "formatted", "loss_spans"])

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", "role", "text").mapInArrow(render, FORMATTED)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """(conv_id, formatted, turns, loss): the turns and the text under the loss mask, read from formatted text.

    Fails on text that TURNS cannot have written.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns, losses = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                found, at = [], 0
                while at < len(text):
                    match = TURN.match(text, at)
                    if not match:
                        raise ValueError(f"not a turn: {text[at:at + 80]!r}")
                    found.append({"role": unescape(match[1]), "text": unescape(match[2])})
                    at = match.end()
                turns.append(found)
                losses.append("".join(unescape(text[s["start"]:s["end"]]) for s in spans))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("formatted"), pa.array(turns, turn),
                                              pa.array(losses, pa.string())], ["conv_id", "formatted", "turns", "loss"])

    return formatted.mapInArrow(read, READ)
