"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors with similar directions form clusters. Within a cluster, no anchor
is further than some angle from the cluster's centre, so a row's angle to the
centre bounds its score with every one of them. Each cluster sorts the rows by
that bound once. All its anchors walk this one list, and each stops where the
bound proves that nothing further on can change its result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm import vectors as V
from rowtide.llm.graph import saved

#: The clusters are fitted to so many anchors at most; all anchors are then assigned to them.
SAMPLE = 4096

#: Anchors that a cluster should hold, and the most clusters.
CLUSTER_ROWS = 256
CLUSTERS = 64

#: Rows of the list that are scored at once, and anchors that walk it together.
STRIDE = 1024
WALKERS = 512


def unit(matrix: np.ndarray) -> np.ndarray:
    """Each row at length 1; rows of zeros stay."""
    matrix = matrix.astype(np.float64)
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, lengths, out=np.zeros_like(matrix), where=lengths > 0)


def percent(scores: np.ndarray, share: int) -> np.ndarray:
    """``share`` percent of ``scores``, rounded down."""
    return scores // 100 * share + scores % 100 * share // 100


def centres(anchors: DataFrame, n: int) -> np.ndarray:
    """Centres of ``n`` clusters by direction, fitted to :data:`SAMPLE` anchors, those with the least hashes of their ids."""
    sample = unit(V.matrix(anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"]))
    found = sample[:n]
    for _ in range(10 if len(sample) else 0):
        nearest = np.argmax(sample @ found.T, axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        found = np.where(np.any(sums, axis=1, keepdims=True), unit(sums), found)
    return found


def with_parts(anchors: DataFrame) -> tuple[DataFrame, int]:
    """Adds ``part``: the cluster of each anchor, or one of several equal parts of a large cluster."""
    n = max(1, min(CLUSTERS, anchors.count() // CLUSTER_ROWS))
    fitted = centres(anchors, n)

    @F.arrow_udf("int")
    def cluster(vectors: pa.Array) -> pa.Array:
        if not len(fitted):
            return pa.array(np.zeros(len(vectors), np.int32))
        rows = V.matrix(pa.chunked_array([vectors]), fitted.shape[1])
        return pa.array(np.argmax(rows[:, : fitted.shape[1]] @ fitted.T, axis=1).astype(np.int32))

    placed = saved(anchors.withColumn("cluster", cluster("vector")))
    sizes = {row.cluster: row["count"] for row in placed.groupBy("cluster").count().collect()}
    first, splits = 0, []
    for k in range(n):
        splits.append((first, -(-sizes.get(k, 1) // V.PART_ROWS)))
        first += splits[-1][1]
    of = F.element_at(F.array(*(F.struct(F.lit(a).alias("first"), F.lit(b).alias("n")) for a, b in splits)), F.col("cluster") + 1)
    return placed.withColumn("part", of["first"] + F.pmod(F.xxhash64("id"), of["n"]).cast("int")).drop("cluster"), first


class SharedList:
    """The rows of a block, by descending bound of their scores with the anchors of one part."""

    def __init__(self, anchors: pa.Table, rows: pa.Table):
        rows = rows.sort_by("id")
        self.n = len(rows)
        members, listed = V.both_matrices(anchors["vector"], rows["vector"], max(1, self.n))
        directions, lengths = unit(members), np.linalg.norm(listed.astype(np.float64), axis=1)
        centre = unit(directions.sum(axis=0, keepdims=True))[0]
        widest = np.arccos(np.clip((directions @ centre).min(initial=1), -1, 1))
        angles = np.arccos(np.clip(unit(listed) @ centre, -1, 1))
        # Cosines of the least angle that a row can have with an anchor; a little is added for rounding errors.
        bounds = lengths * (np.cos(np.maximum(0, angles - widest)) + 1e-6)
        order = np.argsort(-bounds, kind="stable")
        self.bounds, self.rows, self.members = np.append(bounds[order], 0), listed[order], members
        self.lengths = np.linalg.norm(members.astype(np.float64), axis=1)
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()[order]
        self.order = order

    def walk(self, walkers: np.ndarray, choose, count: int, wanted: int, done) -> np.ndarray:
        """The ``count`` best keys for each of ``walkers`` and each of its ``wanted`` results.

        A key is a score times the number of rows, plus what makes the smaller id win. ``choose(walkers, scores,
        part)`` says which scores of a part of the list count for which result; ``done(walkers, worst, bounds)``,
        which walkers can stop, given their worst kept scores and the bounds of all later scores.
        """
        none = -np.inf if self.members.dtype == np.float64 else np.iinfo(np.int64).min
        kept = np.full((len(walkers), wanted, count), none, dtype=self.members.dtype)
        active = np.arange(len(walkers))
        for first in range(0, self.n, STRIDE):
            part = slice(first, first + STRIDE)
            scores = self.members[walkers[active]] @ self.rows[part].T
            keys = scores * self.n + (self.n - 1 - self.order[part])
            for k, fits in enumerate(choose(walkers[active], scores, part)):
                kept[active, k] = V.best(np.concatenate([kept[active, k], np.where(fits, keys, none)], axis=1), count)
            bounds = self.lengths[walkers[active]] * self.bounds[min(self.n, first + STRIDE)]
            worst = np.floor(kept[active].min(axis=2).astype(np.float64) / self.n)
            active = active[~done(walkers[active], worst, bounds + 1)]
            if not len(active):
                break
        return kept

    def found(self, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Walker, result, id and score of each key in ``kept``."""
        at = np.nonzero(kept != (-np.inf if kept.dtype == np.float64 else np.iinfo(np.int64).min))
        keys = kept[at].astype(np.int64)
        return at[0], at[1], self.ids[self.n - 1 - keys % self.n], keys // self.n


def positives_of(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """For each anchor of a part, the ``count`` best other rows with its label in a block."""
    out = [(np.zeros(0, np.int64),) * 3]
    if len(anchors) and len(rows):
        shared, names, labels = SharedList(anchors, rows), anchors["id"].to_numpy(), anchors["label"].to_numpy()

        def same_label(walkers, scores, part):
            yield (shared.labels[part] == labels[walkers, None]) & (shared.ids[shared.order[part]] != names[walkers, None])

        for first in range(0, len(names), WALKERS):
            walkers = np.arange(first, min(first + WALKERS, len(names)))
            walker, _, ids, scores = shared.found(shared.walk(walkers, same_label, count, 1, lambda _, worst, bounds: worst[:, 0] > bounds))
            out.append((names[walkers[walker]], ids, scores))
    return pa.table(dict(zip(("anchor_id", "id", "score"), map(np.concatenate, zip(*out)))))


def negatives_of(anchors: pa.Table, rows: pa.Table, count: int, low: int, high: int) -> pa.Table:
    """For each anchor of a part and each of its positives, the ``count`` best rows of a block with another label and a score in range."""
    out = [(np.zeros(0, np.int64),) * 4]
    if len(anchors) and len(rows):
        shared, names, labels = SharedList(anchors, rows), anchors["id"].to_numpy(), anchors["label"].to_numpy()
        positives, ids = V.matrix(anchors["positive_scores"]), V.matrix(anchors["positive_ids"])
        there = np.arange(positives.shape[1]) < np.diff(anchors["positive_ids"].combine_chunks().offsets.to_numpy())[:, None]
        # Percentages rounded inwards, hundreds first, since a score may fill all its bits.
        least, most = -percent(-positives, low), percent(positives, high)

        def in_range(walkers, scores, part):
            other = shared.labels[part] != labels[walkers, None]
            for k in range(positives.shape[1]):
                yield other & there[walkers, k, None] & (scores >= least[walkers, k, None]) & (scores <= most[walkers, k, None])

        def done(walkers, worst, bounds):
            return ((worst > bounds[:, None]) | (least[walkers] > bounds[:, None]) | (least > most)[walkers] | ~there[walkers]).all(axis=1)

        for first in range(0, len(names), WALKERS):
            walkers = np.arange(first, min(first + WALKERS, len(names)))
            walker, k, found, scores = shared.found(shared.walk(walkers, in_range, count, positives.shape[1], done))
            out.append((names[walkers[walker]], ids[walkers[walker], k], found, scores))
    return pa.table(dict(zip(("anchor_id", "positive_id", "id", "score"), map(np.concatenate, zip(*out)))))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for each anchor and each of its positives among ``rows``.

    Both frames are (id long, label, vector array<long>), with labels of a whole-number type. Rows with a null take
    no part; of rows with one id, the least by label and vector does. Scores are inner products and
    must fit 64 bits with the number of rows of a block. An anchor's positives are the
    ``positives`` best other rows of its label. Negatives are the ``negatives``
    best rows of other labels that score ``low`` to ``high`` percent of the positive. Equal scores rank by id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score;
    no row for a positive without negatives.
    """

    def usable(frame: DataFrame) -> DataFrame:
        frame = frame.select("id", F.col("label").cast("long").alias("label"), "vector").dropna()
        return saved(V.one_for_each_id(frame, ["label", "vector"]))

    rows, anchors = usable(rows), usable(anchors)
    n_blocks = V.number_of_blocks(rows)
    dealt = rows.withColumn("block", V.dealt("id", n_blocks))
    asked, n_parts = with_parts(anchors)
    found = V.search(asked, dealt, n_parts, n_blocks, lambda a, b: positives_of(a, b, positives), "anchor_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    best = saved(found.withColumn("rank", rank).where(F.col("rank") <= positives).drop("rank"))
    lists = best.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("found"))
    lists = lists.select(F.col("anchor_id").alias("id"), F.col("found.id").alias("positive_ids"), F.col("found.score").alias("positive_scores"))
    asked = saved(asked.join(lists, "id"))
    near = V.search(asked, dealt, n_parts, n_blocks, lambda a, b: negatives_of(a, b, negatives, low, high), "anchor_id long, positive_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    chosen = near.withColumn("rank", rank).where(F.col("rank") <= negatives)
    scored = best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return chosen.join(scored, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
