"""Benchmark passages in training documents, found by spaced seeds.

A seed is a mask over consecutive words that ignores some of them, so it still
matches where words there were replaced. Hashes of all masked places in the
documents meet those of the benchmark; around each hit, document and benchmark
item are compared word by word along their common alignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.graph import saved

#: Places of the words that each seed compares. Of any five words in a row that agree but for one, some seed compares only those that agree.
#: Where a fifth of an item's words at most is replaced, there are five such words.
SEEDS = ((0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 3, 4), (0, 1, 2, 4))
#: Words compared before and after the first one of a seed's place.
BEFORE, AFTER = 13, 23
#: Words that must agree there, or this share of a shorter item.
MIN_WORDS, MIN_SHARE = 13, 0.8
#: Items with fewer words must agree in all of them.
INEXACT_WORDS = 11
#: Letters of scripts that put no blanks between words; each counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\u30FC]"
#: Benchmark seeds that are broadcast at a time; further ones take further passes.
BLOCK_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    return F.filter(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $0 "), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(rows: DataFrame, masks: Sequence[tuple[int, ...]], *columns: str, places: Column | None = None) -> DataFrame:
    """One row for each of ``masks`` and place in ``words``, with its hash; those that reach over the end have nulls."""
    # Places come from a generator, so that hashing stays in generated code.
    every = F.sequence(F.lit(1), F.size("words")) if places is None else places
    at = rows.select(*columns, "words", F.explode(every).alias("at"))
    hashes = [F.when(F.col("at") + mask[-1] <= F.size("words"), F.xxhash64(F.lit(sum(1 << i for i in mask)), *(F.get("words", F.col("at") + (i - 1)) for i in mask))) for mask in masks]
    return at.select(*columns, "words", "at", F.explode(F.array(*hashes)).alias("seed"))


def _item_seeds(items: DataFrame, short: Sequence[tuple[int, ...]]) -> DataFrame:
    """All seeds of items that may have replaced words, and one at the start of each other item."""
    first, n_words = F.array(F.lit(1)), F.size("words")
    seeds = _seeds(items.where(n_words >= INEXACT_WORDS), SEEDS, "item_id")
    seeds = seeds.unionByName(_seeds(items.where((n_words < INEXACT_WORDS) & (n_words >= len(SEEDS[0]))), SEEDS[:1], "item_id", places=first))
    for mask in short:
        seeds = seeds.unionByName(_seeds(items.where(n_words == len(mask)), [mask], "item_id", places=first))
    return seeds.where("seed is not null")


def leaks(docs: DataFrame, benchmark: DataFrame, block_seeds: int = BLOCK_SEEDS) -> DataFrame:
    """Benchmark items that occur in documents, as (doc_id, item_id, n_equal, n_words, start).

    Words are runs of letters and digits in lower case. An item occurs where
    13 words, or 80 % of the item's if that is fewer, agree with the document
    on and around a seed's place; ``start`` is the document's word at the item's
    first one, and may lie before the text. The best place is returned. Items
    of fewer than 11 words must agree as a whole, so one of a single word occurs
    wherever that word does. In scripts without blanks, such as Chinese, Japanese
    and Thai, each letter is a word. Null texts and ids: a null text matches nothing, a
    null id stays null. Repeated rows give one result.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    # Seeds of one to three words are looked for only if an item is that short.
    short = [tuple(range(row[0])) for row in items.select(F.size("words")).where(F.size("words") < len(SEEDS[0])).distinct().collect()]
    seeds = saved(_item_seeds(items, short).select("item_id", F.size("words").alias("n_words"), F.col("at").alias("item_at"), "seed"))
    n_blocks = seeds.count() // block_seeds + 1
    words = docs.select("doc_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    found = None
    for block in range(n_blocks):
        part = seeds.where(F.pmod(F.xxhash64("seed", "item_id"), F.lit(n_blocks)) == block)
        hits = _seeds(words, [*SEEDS, *short], "doc_id").join(F.broadcast(part), "seed")
        start = F.col("at") - F.col("item_at")
        # Only a stretch of bounded length goes on, however long texts and items are.
        low = F.greatest(F.col("item_at") - BEFORE, F.lit(1), 1 - start)
        high = F.least(F.col("item_at") + AFTER, F.col("n_words"))
        hits = hits.select("doc_id", "item_id", "n_words", start.alias("start"), low.alias("low"), F.slice("words", start + low, high - low + 1).alias("near"))
        found = hits if found is None else found.unionByName(hits)
    aligned = found.distinct().join(items.withColumnRenamed("words", "item"), "item_id")
    equal = F.size(F.filter(F.zip_with("near", F.slice("item", F.col("low"), F.size("near")), lambda a, b: a == b), lambda same: same))
    enough = F.when(F.col("n_words") < INEXACT_WORDS, F.col("n_words")).otherwise(F.least(F.lit(MIN_WORDS), F.ceil(F.col("n_words") * MIN_SHARE)))
    compared = aligned.select("doc_id", "item_id", "n_words", "start", equal.alias("n_equal")).where(F.col("n_equal") >= enough)
    best = compared.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_equal", "n_words", "start")).alias("best"))
    return best.select("doc_id", "item_id", "best.n_equal", "best.n_words", "best.start")


def leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The ``doc_id`` of each document that gives a benchmark item away.

    Items of one to three words, such as "yes", occur in most texts by chance. They
    count only where a line of the text has no other words.
    """
    found = leaks(docs, benchmark)
    few = found.where(F.col("n_words") < len(SEEDS[0])).select("doc_id", "item_id")
    asked = few.join(benchmark.select("item_id", _words(F.col("text")).alias("item")), "item_id").groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(asked, F.col("id").eqNullSafe(F.col("doc_id")))
    alone = F.exists(F.split("text", "\n"), lambda line: F.array_contains("items", _words(line)))
    return found.where(F.col("n_words") >= len(SEEDS[0])).select("doc_id").unionByName(texts.where(alone).select("doc_id")).distinct()


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All occurrences of ``benchmark`` items in ``documents``."""
    return leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
