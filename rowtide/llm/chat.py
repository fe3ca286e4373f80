"""Conversations as training text, with a loss mask over what the assistant says.

A turn is written as ``<s>[role] text</s>``. Signs that could start or end such a
mark are escaped inside roles and texts, so no text can pose as a mark and every
turn can be read back. All turns of an Arrow batch are put together at once: segment
lengths give offsets, and headers and contents are copied to their places in one
buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rowtide.llm.arrays import row_blocks, slice_positions, text_bytes

#: Signs that marks are made of, and how texts write them.
ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g", "[": "\\b", "]": "\\e"}
PLAIN = {code: sign for sign, code in ESCAPES.items()}
TURN = re.compile(r"<s>\[([^\]]*)\] ([^<]*)</s>")
#: Role whose texts the loss covers.
LEARNED = "assistant"


def escape(texts: pa.Array) -> pa.Array:
    for sign, code in ESCAPES.items():
        texts = pc.replace_substring(texts, sign, code)
    return texts


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda m: PLAIN[m[0]], text) if "\\" in text else text


def assemble(conversations: np.ndarray, roles: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row for each run of equal numbers in ``conversations``: its formatted text and the spans of the loss.

    Spans are pairs of byte positions (start, end) in the row's text.
    """
    headers = pc.binary_join_element_wise("<s>[", escape(roles), "] ", "")
    footers = pa.array(["</s>"] * len(texts))
    parts = [text_bytes(x) for x in (headers, escape(texts), footers)]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in parts])
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    buffer = np.empty(int(ends[-1, -1]), dtype=np.uint8)
    for k, (data, _) in enumerate(parts):
        buffer[slice_positions(starts[:, k], lengths[:, k])] = data
    first = np.flatnonzero(np.diff(conversations, prepend=conversations[0] - 1))
    bounds = np.append(starts[first, 0], len(buffer))
    learned = np.flatnonzero(np.asarray(pc.equal(roles, LEARNED)))
    origin = bounds[np.searchsorted(first, learned, side="right") - 1]
    spans = np.column_stack([starts[learned, 1] - origin, ends[learned, 1] - origin]).astype(np.int32)
    counts = np.append(np.searchsorted(learned, first), len(learned)).astype(np.int32)
    return pa.record_batch({
        "row": first,
        "formatted": pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(buffer)]),
        "loss": pa.ListArray.from_arrays(counts * 2, pa.array(spans.ravel()))})


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` (conv_id, turn, role, text) as (conv_id, part, formatted, loss).

    Turns are in order of turn, then role and text; null roles and texts are
    empty, null ids form one conversation, and repeated rows are turns of their
    own. A conversation has one row or several; joined in order of ``part`` they
    are its text, so that no conversation has to fit into one task. ``loss`` holds
    the byte positions in ``formatted`` between which the assistant speaks:
    start, end, start, end and so on.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange("conv_id", "turn", "role").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in row_blocks(np.asarray(pc.binary_length(batch["text"]), dtype=np.int64), 1 << 20):
                block = batch.slice(*run)
                codes = np.asarray(block["conv_id"].dictionary_encode(null_encoding="encode").indices, dtype=np.int64)
                made = assemble(codes, block["role"], block["text"])
                yield pa.record_batch({"conv_id": block["conv_id"].take(made["row"]), "formatted": made["formatted"], "loss": made["loss"]})

    # Ids rise with partitions and rows, which are in order.
    return rows.mapInArrow(formatted, f"conv_id {kind}, formatted string, loss array<int>").select("conv_id", F.monotonically_increasing_id().alias("part"), "formatted", "loss")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) that a formatted text holds."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and returns counts and digests of their turns and of the text under the loss.

    The parts of a conversation stream through one task in order; nothing but
    the state of its digests is kept.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    id_type = to_arrow_type(formatted.schema["conv_id"].dataType)
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(parts, key=lambda row: row["conv_id"]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for part in own:
                chars += len(part["formatted"])
                for role, text in read_turns(part["formatted"]):
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                raw = part["formatted"].encode()
                for start, end in zip(part["loss"][::2], part["loss"][1::2]):
                    text = unescape(raw[start:end].decode())
                    loss.update(text.encode())
                    loss_chars += len(text)
            yield pa.record_batch({"conv_id": pa.array([conv_id], id_type), "n_turns": [n_turns], "turns_sha256": [turns.hexdigest()],
                                   "loss_chars": [loss_chars], "loss_sha256": [loss.hexdigest()], "formatted_chars": [chars]})

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(digested, schema)
