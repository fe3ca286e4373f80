"""Passages that repeat within and across documents, by content-defined chunks.

A gear rolling hash of the last bytes decides where a text may be cut, so cuts
move with the content when something is inserted before it. From each cut, a
chunk runs to the first cut that is far enough away. Chunks are deduplicated by
digest, and overlapping repeats are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.arrays import BYTE_CODES, row_blocks, text_bytes

#: Bits of the gear hash that must be zero at a cut, and bytes that must follow the previous candidate.
CUT_BITS, CUT_GAP = 4, 12
#: Least bytes of a chunk.
MIN_BYTES = 48
#: Least bytes of a repeated passage, about 20 words: phrases that many texts share stay.
MIN_SPAN = 128


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions in ``data`` where a text may be cut. Each depends on few bytes before it only."""
    # Each step doubles the number of bytes that the hash covers, up to 16.
    gear = BYTE_CODES[data] >> np.uint64(32)
    for width in (1, 2, 4, 8):
        gear[width:] = gear[width:] + (gear[:-width] << np.uint64(width))
    found = np.flatnonzero((gear >> np.uint64(15)) & np.uint64((1 << CUT_BITS) - 1) == 0) + 1
    if len(found):
        found = found[np.diff(found, prepend=-CUT_GAP) >= CUT_GAP]
    # Texts lie side by side: a cut needs a whole window within its own.
    start = offsets[np.searchsorted(offsets, found, side="right") - 1]
    return found[found - start >= 16 + CUT_GAP]


def _chunks(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Row, start, size and digest of every chunk of ``texts``."""
    data, offsets = text_bytes(texts)
    at = cuts(data, offsets)
    ends = np.searchsorted(at, at + MIN_BYTES)
    row = np.searchsorted(offsets, at, side="right") - 1
    whole = ends < len(at)
    whole[whole] = row[ends[whole]] == row[whole]
    first, last, row = at[whole], at[ends[whole]], row[whole]
    raw = data.tobytes()
    digests = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), last.tolist())], dtype=np.uint64)
    return row, first - offsets[row], last - first, digests.view(np.int64)


def chunks(docs: DataFrame) -> DataFrame:
    """All chunks of each ``text``, as (doc_id, start, size, digest) with positions in UTF-8 bytes."""
    docs = docs.select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in row_blocks(np.asarray(pa.compute.binary_length(batch["text"]).fill_null(0), dtype=np.int64), 1 << 20):
                part = batch.slice(*run)
                row, start, size, digest = _chunks(part["text"])
                yield pa.record_batch({"doc_id": part["doc_id"].take(pa.array(row)), "start": start, "size": size.astype(np.int32), "digest": digest})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, start long, size int, digest long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans of text that occur earlier, as (doc_id, start, end, first_doc_id).

    Positions are UTF-8 bytes. Earlier is a smaller doc_id, or a place further
    ahead in the same document that does not overlap the later one, and
    ``first_doc_id`` has the first copy of the span's beginning. Passages with
    128 bytes between two cuts are found, which nearly every passage of 50 words
    has; shorter ones are left alone. Null and short texts have no chunks; rows with a null doc_id are
    ignored, and rows that repeat a doc_id are one document.
    """
    found = chunks(docs.where("doc_id is not null"))
    repeated = (found.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max(F.struct("doc_id", "start")).alias("last"))
                .where("first < last").select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")))
    later = found.join(repeated, "digest").where("doc_id > first_doc_id or start >= first_start + size")
    # Chunks of a document overlap or adjoin within a span.
    earlier = Window.partitionBy("doc_id").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    marked = later.select("doc_id", "first_doc_id", "start", (F.col("start") + F.col("size")).alias("end"), "size")
    marked = marked.withColumn("opens", F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)).cast("int"))
    span = F.sum("opens").over(Window.partitionBy("doc_id").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, 0))
    return (marked.withColumn("span", span).groupBy("doc_id", "span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first_doc_id", "start").alias("first_doc_id"))
            .where(F.col("end") - F.col("start") >= MIN_SPAN).drop("span"))


def without_spans(docs: DataFrame, spans: DataFrame, listed: str | None = None) -> DataFrame:
    """``docs`` with the bytes of ``spans`` (doc_id, start, end) cut out of each text.

    Characters that a span cuts in two go with it. Other columns stay. A column
    named ``listed`` gets the spans of each text, with null where there are none.
    """
    more = [x for x in spans.columns if x not in ("doc_id", "start", "end")]
    cut_out = spans.groupBy(F.col("doc_id").alias("cut_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end", *more))).alias("spans"))

    @F.arrow_udf("string")
    def rest(texts: pa.Array, cut: pa.Array) -> pa.Array:
        kept = []
        for text, own in zip(texts.to_pylist(), cut.to_pylist()):
            if text is not None and own:
                raw, ends = text.encode(), [0, *(x["end"] for x in own)]
                starts = [*(x["start"] for x in own), len(raw)]
                text = "".join(raw[a:b].decode(errors="ignore") for a, b in zip(ends, starts))
            kept.append(text)
        return pa.array(kept, pa.string())

    joined = docs.join(cut_out, docs["doc_id"] == cut_out["cut_id"], "left")
    return joined.select(*((rest(docs["text"], cut_out["spans"]).alias("text") if x == "text" else docs[x]) for x in docs.columns),
                         *([cut_out["spans"].alias(listed)] if listed else []))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` without the passages that occur earlier, and the spans where those were."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_spans(docs, repeated_spans(docs), "spans")
