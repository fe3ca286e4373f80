"""Helpers for joins whose keys or graphs exceed one machine: key filters of fixed size and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import shared_folder


#: Makes Spark delete a query's shuffle files when the query ends, not when the driver collects garbage.
FREES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared checkpoint folder and read back, which cuts its lineage.

    Its shuffle files are of no more use then and are deleted at once.
    """
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    before = spark.conf.get(FREES_SHUFFLES, None)
    spark.conf.set(FREES_SHUFFLES, "true")
    try:
        # The setting counts when a query is made, so make a new one.
        return frame.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(FREES_SHUFFLES)
        else:
            spark.conf.set(FREES_SHUFFLES, before)


class KeyFilter:
    """A bitmap of 64-bit hashed keys with a fixed number of bits.

    It passes every key that it holds and few others, so it may only thin out
    rows before an exact join. Spark sets the bits; the driver gets at most
    ``2**log_bits / 64`` numbers whatever the number of keys.
    """

    def __init__(self, keys: DataFrame, column: str, log_bits: int = 24):
        self.mask = np.uint64((1 << log_bits) - 1)
        bit = F.col(column).bitwiseAND(F.lit(int(self.mask)))
        words = (keys.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))").alias("bit"))
                 .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
        self.bits = np.zeros(1 << (log_bits - 6), dtype=np.uint64)
        self.bits[words["word"].to_numpy()] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys & self.mask
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) != 0


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) reaches, as (node, component).

    Each round links every node to the smallest neighbour of its own
    neighbourhood, which at least halves long chains, until nothing changes.
    """
    both = links.select("a", "b").where("a <> b")
    edges, before = saved(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()), None
    while True:
        # Large star: every greater neighbour moves to the smallest one; then
        # small star: every smaller neighbour does.
        either = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = either.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = either.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(lower, "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(joined.select("a", F.col("low").alias("b")))
        new = saved(small.where("a <> b").distinct())
        state = new.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges, before = new, state
