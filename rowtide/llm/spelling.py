"""Groups the spelling variants of a vocabulary.

Two words are near if one letter inserted, deleted or replaced turns one into
the other. Comparing all words with each other is out of the question, so each
word generates its edits instead. Nearly all edits are no words: Bloom filters
of the vocabulary, one for each word length, throw those out on the spot, and
only the rest is shuffled to an exact join with the vocabulary.

A filter is an array of 64-bit blocks. A word sets :data:`BITS` bits of one
block, so a test reads memory once. The filters that are broadcast together
never exceed :data:`FILTER_WORDS` blocks: a larger vocabulary is dealt to
several passes by length and hash, and every edit is tested in the pass of
its own filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import GOLDEN, mix, slice_positions
from rowtide.llm.graph import saved

#: Blocks broadcast at once (16 MB), and words for each block.
FILTER_WORDS = 1 << 21
WORDS_PER_BLOCK = 4

#: Bits that a word sets in its block.
BITS = 5

#: Words of a task: each has hundreds of edits.
TASK_WORDS = 10_000

#: Edits tested together, which bounds a task's working memory.
EDITS = 1 << 20

#: The multiplier of the hash and its inverse modulo 2**64.
STEP = int(GOLDEN)
BACK = pow(STEP, -1, 1 << 64)

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters (up to U+00FF) of ``text``, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


class Words:
    """Code points of the words of an Arrow batch, and hashes of every prefix.

    The hash of a word is the sum of its letters' codes times the powers of
    :data:`STEP`, so the hash of an edit follows from those of the word.
    """

    def __init__(self, words: pa.Array):
        self.texts = words.to_pylist()
        self.letters = np.frombuffer("".join(self.texts).encode("utf-32-le"), dtype=np.uint32)
        self.lengths = np.array([len(x) for x in self.texts], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.owner = np.repeat(np.arange(len(self.texts)), self.lengths)
        self.place = slice_positions(np.zeros(len(self.texts), dtype=np.int64), self.lengths)
        longest = int(self.lengths.max(initial=0))
        self.powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(longest, STEP, np.uint64)]), dtype=np.uint64)
        terms = letter_codes(self.letters) * self.powers[self.place]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        #: Of each letter: the sum of all before it in its word; of each word: the sum of all its letters.
        self.before = sums[:-1] - np.repeat(sums[self.starts], self.lengths)
        self.hashes = sums[self.starts + self.lengths] - sums[self.starts]


def letter_codes(letters: np.ndarray) -> np.ndarray:
    return mix((letters.astype(np.uint64) + np.uint64(1)) * GOLDEN)


class Filters:
    """Where the filter of each length lies, and in which pass it is tested.

    ``counts`` are (length, number of words). A length with more words than
    one pass holds is split by hash into several filters.
    """

    def __init__(self, counts: list[tuple[int, int]]):
        counts = sorted(counts)
        limit = FILTER_WORDS * WORDS_PER_BLOCK
        self.lengths = np.array([length for length, _ in counts], dtype=np.int64)
        self.splits = np.array([-(-n // limit) for _, n in counts], dtype=np.int64)
        self.first = np.cumsum(self.splits) - self.splits
        sizes = np.repeat([-(-n // (WORDS_PER_BLOCK * s)) for (_, n), s in zip(counts, self.splits)], self.splits).astype(np.int64)
        self.sizes, self.offsets, self.passes = sizes, np.zeros_like(sizes), np.zeros_like(sizes)
        used = number = 0
        for k, size in enumerate(sizes):
            if used + size > FILTER_WORDS and used:
                number, used = number + 1, 0
            self.offsets[k], self.passes[k] = used, number
            used += size
        self.n_passes = number + 1

    def blocks(self, hashes: np.ndarray, lengths: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The block and the bits of each word in pass ``number``; block -1 where no filter of that pass has its length."""
        keys = mix(hashes + lengths.astype(np.uint64) * GOLDEN)
        at = np.minimum(np.searchsorted(self.lengths, lengths), len(self.lengths) - 1)
        one = self.first[at] + ((keys >> np.uint64(40)) % self.splits[at].astype(np.uint64)).astype(np.int64)
        inside = (self.lengths[at] == lengths) & (self.passes[one] == number)
        block = self.offsets[one] + (((keys >> np.uint64(32)) * self.sizes[one].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros(keys.shape, dtype=np.uint64)
        for k in range(BITS):
            bits |= np.uint64(1) << ((keys >> np.uint64(6 * k)) & np.uint64(63))
        return np.where(inside, block, -1), bits


def built(vocabulary: DataFrame, filters: Filters, number: int) -> np.ndarray:
    """The filters of pass ``number``. Spark joins the bits, so the driver gets one row for each block at most."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(0))
            block, bits = filters.blocks(words.hashes, words.lengths, number)
            yield pa.record_batch({"block": block[block >= 0], "bits": bits[block >= 0].view(np.int64)})

    found = vocabulary.select("word").mapInArrow(marked, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_WORDS, dtype=np.uint64)
    out[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def likely_edits(words: Words, alphabet: np.ndarray, filters: Filters, number: int, bits: np.ndarray) -> Iterator[tuple[int, str]]:
    """Edits of ``words`` that pass the filters, as (index of the word, edit).

    Deletions, and replacements by a later letter of ``alphabet``: the other
    word of each pair generates the rest.
    """

    def passing(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        block, wanted = filters.blocks(hashes, lengths, number)
        return (block >= 0) & ((bits[block] & wanted) == wanted)

    owner, place, codes = words.owner, words.place, letter_codes(words.letters)
    power = words.powers[place]
    after = words.hashes[owner] - words.before - codes * power
    # Deleting either of two equal neighbours gives the same word.
    last = np.append((words.letters[1:] != words.letters[:-1]) | (owner[1:] != owner[:-1]), True)[: len(owner)]
    shorter = passing(words.before + after * np.uint64(BACK), words.lengths[owner] - 1)
    for k in np.nonzero(shorter & last)[0]:
        word, at = words.texts[owner[k]], place[k]
        yield owner[k], word[:at] + word[at + 1 :]
    added = letter_codes(alphabet)
    rows = max(1, EDITS // max(1, len(alphabet)))
    for first in range(0, len(owner), rows):
        part = slice(first, first + rows)
        hashes = (words.hashes[owner[part]] - codes[part] * power[part])[:, None] + added[None, :] * power[part][:, None]
        later = alphabet[None, :] > words.letters[part][:, None]
        at_row, letter = np.nonzero(later)
        good = passing(hashes[at_row, letter], words.lengths[owner[part]][at_row])
        for k, c in zip(at_row[good] + first, alphabet[letter[good]]):
            word, at = words.texts[owner[k]], place[k]
            yield owner[k], word[:at] + chr(c) + word[at + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs (word, near, near_n) of words of ``vocabulary`` (word, n) that differ by one edit.

    Words are distinct and not null.
    """
    context = vocabulary.sparkSession.sparkContext
    counts = [(row.size, row.n) for row in vocabulary.groupBy(F.length("word").alias("size")).agg(F.count("*").alias("n")).collect()]
    if not counts:
        return vocabulary.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct().collect()
    alphabet = np.array(sorted(ord(row.letter) for row in letters), dtype=np.uint32)
    filters, pairs = Filters(counts), None
    tasks = max(context.defaultParallelism, sum(n for _, n in counts) // TASK_WORDS)
    dealt = vocabulary.select("word", "n").repartition(tasks)
    for number in range(filters.n_passes):
        sent = context.broadcast(built(vocabulary, filters, number))

        def edited(batches: Iterator[pa.RecordBatch], number: int = number, sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(likely_edits(Words(batch.column(0)), alphabet, filters, number, sent.value))
                rows = batch.take(pa.array([k for k, _ in found], pa.int64()))
                yield pa.record_batch({"word": rows.column(0), "n": rows.column(1), "near": pa.array([x for _, x in found], pa.string())})

        known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
        part = dealt.mapInArrow(edited, "word string, n long, near string").join(known, "near")
        pairs = part if pairs is None else pairs.unionByName(part)
    return pairs.select(F.inline(F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def roots(forms: DataFrame) -> DataFrame:
    """The end of the chain of forms of each word, as (word, root), of ``forms`` (word, form).

    A word without a form is its own root. Each round doubles the length of
    the chain that is followed, so a few rounds reach every end. Chains must not
    be circular.
    """
    ends = saved(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        following = ends.where("word <> root").select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = saved(ends.join(following, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        ends = longer.select("word", "root")
        if not longer.where("moved").head(1):
            return ends


def variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each frequent word of ``words`` (column ``word``, a row for each occurrence) with the form it varies.

    Words of fewer than ``min_length`` letters or ``min_count`` occurrences
    take no part, and neither do null ones. The form is the near word with the most
    occurrences, the first in code-point order if several have them, provided it has
    ``ratio`` times those of the word. Returns word, form, root (the last word that
    forms lead to), n, n_near and form_n; without words, no rows.
    """
    counted = words.select("word").where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = saved(counted)
    most = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), most.alias("best"))
    best, accepted = F.col("best"), -F.col("best.less") >= ratio * F.col("n")
    found = saved(vocabulary.join(near, "word", "left").select(
        "word", F.when(accepted, best["form"]).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(accepted, -best["less"]).alias("form_n")))
    return found.join(roots(found), "word").select("word", "form", "root", "n", "n_near", "form_n")
