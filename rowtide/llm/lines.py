"""Removal of passages of lines that occur earlier in the corpus, by winnowing over line hashes.

A window is the shortest stretch of lines, from any line on, that holds enough
characters to count as a passage. The least line hash of each window is its
fingerprint, so every copy of a passage yields the same ones. Windows whose
fingerprint occurs at two places are candidates; those whose content occurred
earlier are repeats. Windows are taken from each line forwards and backwards, so
together they extend over the whole of every repeated run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.graph import saved

#: Characters from which a run of lines counts as a passage.
MIN_CHARS = 40


def _windows(lines: Column, hashes: Column, lengths: Column, min_chars: int, backwards: bool) -> Column:
    """For each filled line the window that starts (or ends) there: first, last, least hash and content hash.

    Every line in ``lines`` has a character at least, so a window has no more
    than ``min_chars`` lines.
    """

    def window(k: Column) -> Column:
        first = F.greatest(k - min_chars + 2, F.lit(1)) if backwards else k + 1
        near = F.slice(lengths, first, F.lit(min_chars) if not backwards else k + 2 - first)
        near = F.reverse(near) if backwards else near
        # The number of lines until the window is long enough, or -1.
        count = F.aggregate(near, F.struct(F.lit(0).alias("chars"), F.lit(0).alias("n")), lambda seen, length: F.when(
            seen["chars"] >= min_chars, seen).otherwise(F.struct((seen["chars"] + length).alias("chars"), (seen["n"] + 1).alias("n"))),
            lambda seen: F.when(seen["chars"] >= min_chars, seen["n"]).otherwise(-1))
        # Most lines are long enough by themselves.
        alone = F.get(lengths, k) >= min_chars
        return F.struct(k.alias("at"), F.when(alone, F.lit(1)).otherwise(count).alias("n"))

    def hashed(found: Column) -> Column:
        first = found["at"] - found["n"] + 1 if backwards else found["at"]
        inside = F.slice(hashes, first + 1, found["n"])
        return F.struct(first.alias("first"), found["n"].alias("n"), F.array_min(inside).alias("fingerprint"), F.xxhash64(inside, found["n"]).alias("content"))

    places = F.sequence(F.lit(0), F.size(lines) - 1)
    found = F.filter(F.transform(places, window), lambda x: x["n"] > 0)
    return F.when(F.size(lines) > 0, F.transform(found, hashed)).otherwise(F.array())


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Numbers of the lines of each text that belong to a passage found earlier, as (key, text_hash, repeats).

    Earlier means a smaller doc_id, or an earlier line of the same text.
    """
    split = docs.select(F.col("doc_id").alias("key"), F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("all_lines"))
    numbered = split.select("key", "text_hash", F.filter(F.transform("all_lines", lambda line, i: F.struct(
        i.alias("i"), F.length(F.trim(line)).alias("length"), F.xxhash64(F.trim(line)).alias("hash"))), lambda x: x["length"] > 0).alias("lines"))
    # Arrays are computed once, below a generator that Spark does not merge.
    numbered = numbered.select("key", "text_hash", F.explode(F.array(F.struct(
        F.transform("lines", lambda x: x["i"]).alias("numbers"), F.transform("lines", lambda x: x["hash"]).alias("hashes"),
        F.transform("lines", lambda x: x["length"]).alias("lengths")))).alias("l"))
    numbers, hashes, lengths = (F.col(f"l.{x}") for x in ("numbers", "hashes", "lengths"))
    windows = numbered.select("key", "text_hash", numbers.alias("numbers"), F.explode(F.concat(
        _windows(numbers, hashes, lengths, min_chars, False),
        # A window of one line is the same in both directions.
        F.filter(_windows(numbers, hashes, lengths, min_chars, True), lambda w: w["n"] > 1))).alias("w"))
    windows = saved(windows.select(
        "key", "text_hash", F.col("w.fingerprint").alias("fingerprint"), F.col("w.content").alias("content"),
        F.slice("numbers", F.col("w.first") + 1, F.col("w.n")).alias("covered")))
    place = F.struct("key", "text_hash", F.element_at("covered", 1).alias("line"))
    repeated = (windows.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                .where("low < high").select("fingerprint"))
    candidates = windows.join(repeated, "fingerprint")
    first = candidates.groupBy("content").agg(F.min(place).alias("source"), F.max(place).alias("end")).where("source < end")
    later = candidates.join(first.select("content", "source"), "content").where(place > F.col("source"))
    return (later.select("key", "text_hash", F.explode("covered").alias("line")).distinct()
            .groupBy("key", "text_hash").agg(F.collect_list("line").alias("repeats")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, count: str = "n_removed") -> DataFrame:
    """``docs`` without lines that repeat an earlier passage; ``count`` says how many each text lost.

    A passage is a run of whole lines with at least ``min_chars`` characters,
    not counting outer blanks; blank lines neither match nor part a run.
    The first copy, by doc_id and line, stays. A null doc_id comes first. Rows
    that repeat both doc_id and text are one text, and keep or lose the same
    lines. A null text stays null. Other columns stay; one named like
    ``count`` is replaced.
    """
    repeats = repeated_lines(docs.select("doc_id", "text"), min_chars)
    hashed = docs.withColumn(count, F.xxhash64("text"))
    joined = hashed.join(repeats, hashed["doc_id"].eqNullSafe(repeats["key"]) & (hashed[count] == repeats["text_hash"]), "left")
    kept = F.array_join(F.filter(F.split(hashed["text"], "\n"), lambda line, i: ~F.array_contains(repeats["repeats"], i)), "\n")
    changed = {"text": F.when(repeats["repeats"].isNull(), hashed["text"]).otherwise(kept),
               count: F.coalesce(F.size(repeats["repeats"]), F.lit(0))}
    return joined.select(*(changed.get(x, hashed[x]).alias(x) for x in hashed.columns))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` without passages of lines that occur earlier."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
