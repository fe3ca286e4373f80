"""Byte-level BPE encoding through a table of distinct words, and decoding through a table of pieces.

Texts are split into words at blanks. The most frequent words of the corpus are encoded once and their ids
are broadcast; each other distinct word is encoded once per block of
documents. Word ids then join back to the texts by position. Decoding joins
each id to its piece in the same way.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowtide.llm.arrays import blocks, row_blocks, slice_positions, text_bytes
from rowtide.llm.graph import saved

#: The split pattern of byte-level vocabularies: contractions, letters, numbers, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Entries of the broadcast word table, and of the words a worker remembers.
TABLE_WORDS, REMEMBERED_WORDS = 1 << 16, 1 << 15
#: Tokens decoded at a time.
BLOCK_TOKENS = 1 << 18
#: Bytes after which a blank may not start a word: white space, and first bytes of longer white space characters.
NO_WORD = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32, 0xC2, 0xE1, 0xE2, 0xE3])


class Vocabulary:
    """A byte-level BPE vocabulary, read from the JSON text of a tokenizers file."""

    def __init__(self, text: str):
        saved = json.loads(text)
        self.text = text
        self.special = [x["content"] for x in saved["added_tokens"]]
        ids = saved["model"]["vocab"]
        # Byte-level files write a byte as a printable character: itself where
        # it is printable Latin-1, else one of those from U+0100 on.
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in ids.items() if piece not in self.special}
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in saved["model"]["merges"]]
        merged = [ids[a + b] for a, b in pairs]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self.encoding = tiktoken.Encoding("words", pat_str=PIECES, special_tokens={},
                                          mergeable_ranks={p: i for i, p in pieces.items()})
        pieces |= {x["id"]: x["content"].encode() for x in saved["added_tokens"]}
        listed = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.piece_lengths = np.array([len(x) for x in listed])
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths
        self.piece_bytes = np.frombuffer(b"".join(listed), dtype=np.uint8)
        self.known: dict[str, bytes] = {}

    @functools.cached_property
    def library(self) -> Tokenizer:
        """The tokenizers library's own encoder, which takes much memory and few texts need."""
        made = Tokenizer.from_str(self.text)
        made.no_truncation()
        made.no_padding()
        return made

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as 32-bit numbers, remembered up to a bounded number of words."""
        if (ids := self.known.get(word)) is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            # Encoders agree on which characters are letters only for
            # characters that Unicode has had for long.
            settled = word.isascii() or all(unicodedata.ucd_3_2_0.category(c) != "Cn" for c in word)
            ids = np.array(self.encoding.encode_ordinary(word), dtype=np.int32).tobytes() if settled else self.encode_text(word)
            self.known[word] = ids
        return ids

    def encode_text(self, text: str) -> bytes:
        """Ids of a whole text by the tokenizers library, as 32-bit numbers."""
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.int32).tobytes()


@functools.lru_cache(maxsize=2)
def _vocabulary(digest: str, text: "_Text") -> Vocabulary:
    return Vocabulary(text.value)


class _Text:
    """A text that is equal to any other, so that only its digest keys the cache."""

    def __init__(self, value: str):
        self.value = value

    def __hash__(self) -> int:
        return 0

    def __eq__(self, other: object) -> bool:
        return isinstance(other, _Text)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of ``texts`` in order, and how many each text has.

    A word starts at a blank before other text. The vocabulary's pattern
    always splits there, so words can be encoded one by one.
    """
    data, offsets = text_bytes(texts)
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[1 : len(data) - 1] = (data[1:-1] == 32) & ~NO_WORD[data[2:]]
    starts[np.maximum(offsets[1:] - 1, 0)] = False
    starts[offsets] = True
    starts[len(data)] = False
    at = np.flatnonzero(starts)
    ends = np.append(at, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return words, np.diff(np.searchsorted(at, offsets))


def frequent_words(docs: DataFrame, size: int = TABLE_WORDS) -> list[str]:
    """Up to ``size`` words that occur most often in all texts.

    A first small count finds from which frequency on so many words are left, and only those reach the driver.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(pa.compute.binary_length(batch.column(0)).fill_null(0), dtype=np.int64)
            for run in row_blocks(sizes, 1 << 22):
                words, _ = split_words(batch.column(0).slice(*run))
                counts = words.value_counts()
                kept = pa.record_batch({"word": counts.field("values"), "n": counts.field("counts")})
                yield kept.filter(pa.compute.less(pa.compute.binary_length(kept["word"]), 64))

    counts = docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Steps of frequency: 16 for each doubling.
    ranked = saved(counts.where("n > 1").withColumn("step", F.floor(F.log2("n") * 16)))
    least, left = None, size
    for row in sorted(ranked.groupBy("step").agg(F.count("*").alias("words")).collect(), reverse=True):
        left -= row.words
        if left < 0:
            break
        least = row.step
    return [] if least is None else [row.word for row in ranked.where(F.col("step") >= least).select("word").collect()]


def _encoded(texts: pa.Array, table: dict[str, bytes], vocabulary: Vocabulary) -> pa.ListArray:
    """Ids of each text: those of its words, joined by position."""
    special = np.zeros(len(texts), dtype=bool)
    for content in vocabulary.special:
        special |= np.asarray(pa.compute.match_substring(texts, content).fill_null(False))
    words, counts = split_words(pa.compute.if_else(pa.array(special), "", texts))
    coded = words.dictionary_encode()
    codes = np.asarray(coded.indices, dtype=np.int64)
    ids = [table[x] if x in table else vocabulary.encode_word(x) for x in coded.dictionary.to_pylist()]
    # A special token's string is found before words are split, so the
    # library encodes such a text, which then counts as one word.
    rows = np.flatnonzero(special)
    codes = np.insert(codes, (np.cumsum(counts) - counts)[rows], len(ids) + np.arange(len(rows)))
    ids += [vocabulary.encode_text(texts[int(i)].as_py()) for i in rows]
    counts[rows] += 1
    sizes = np.array([len(x) for x in ids], dtype=np.int64) // 4
    values = np.frombuffer(b"".join(ids), dtype=np.int32)
    lengths = sizes[codes]
    tokens = values[slice_positions((np.cumsum(sizes) - sizes)[codes], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens, pa.int32()))


def encode(docs: DataFrame, vocabulary: str, ids: str = "ids", table_words: int = TABLE_WORDS) -> DataFrame:
    """Adds the column ``ids`` (array<int>) with the tokens of each whole ``text``.

    ``vocabulary`` is the path of a byte-level tokenizers file, read by the
    driver. Ids equal those of that library without added special tokens;
    truncation and padding are not used. A null or empty text has no ids. Any
    other columns stay; one named like ``ids`` is replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    digest = hashlib.sha256(content.encode()).hexdigest()
    own = _vocabulary(digest, _Text(content))
    table = docs.sparkSession.sparkContext.broadcast(
        (content, {word: own.encode_word(word) for word in frequent_words(docs, table_words)}))

    @F.arrow_udf("array<int>")
    def word_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text, known = table.value
        used = _vocabulary(digest, _Text(text))
        for texts in batches:
            # Ids leave block by block, so neither side holds those of a whole batch.
            for block in blocks(texts, 1 << 19):
                yield _encoded(block, known, used)
            # Workers live on, and others need the memory that Arrow would keep for later.
            pa.default_memory_pool().release_unused()

    # Spark may repeat a deterministic function for every use of its column.
    return docs.withColumn(ids, word_ids.asNondeterministic()(F.col("text")))


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the column ``text`` with what the tokens in ``ids`` spell, special tokens included.

    Ids that the vocabulary lacks, and nulls, spell nothing; bytes that are no
    UTF-8 become replacement characters. A null array gives an empty text.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    digest = hashlib.sha256(content.encode()).hexdigest()
    shared = encoded.sparkSession.sparkContext.broadcast(content)

    @F.arrow_udf("string")
    def spelled(tokens: pa.Array) -> pa.Array:
        used = _vocabulary(digest, _Text(shared.value))
        sizes = np.asarray(tokens.value_lengths().fill_null(0), dtype=np.int64)
        return pa.concat_arrays([_spelled(tokens.slice(*run), used) for run in row_blocks(sizes, BLOCK_TOKENS)]
                                or [pa.array([], pa.string())])

    return encoded.withColumn(text, spelled.asNondeterministic()(F.col(ids)))


def _spelled(tokens: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    known = len(vocabulary.piece_lengths)
    values = np.asarray(tokens.flatten().fill_null(-1), dtype=np.int64)
    found = (values >= 0) & (values < known)
    values = np.where(found, values, 0)
    lengths = np.where(found, vocabulary.piece_lengths[values], 0)
    data = vocabulary.piece_bytes[slice_positions(vocabulary.piece_starts[values], lengths)]
    rows = np.concatenate([[0], np.cumsum(np.asarray(tokens.value_lengths().fill_null(0), dtype=np.int64))])
    ends = np.concatenate([[0], np.cumsum(lengths)])[rows]
    texts = pa.Array.from_buffers(pa.string(), len(tokens), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = data.tobytes()
        texts = pa.array([raw[a:b].decode(errors="replace") for a, b in zip(ends, ends[1:])], pa.string())
    return texts


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes and decodes every document; token counts and digests of the ids and of the decoded text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return digests(decode(encode(docs, vocabulary).drop("text"), vocabulary))


def digests(decoded: DataFrame) -> DataFrame:
    """One row per document with digests in place of its ids and decoded text."""
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
