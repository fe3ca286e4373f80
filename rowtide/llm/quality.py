"""A regularised quadratic discriminant that tells well-formed text from junk.

Each text is described by a few transformed statistics of its characters and
words. Each class gets a Gaussian whose covariance is shrunk towards the
pooled one and towards a sphere. A score is the logistic function of the
difference of the two log-densities, from Mahalanobis distances by cached
Cholesky factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Share of the pooled covariance, and of a sphere, in each class covariance.
POOLED, SPHERE = 0.3, 0.05
#: Score from which a text counts as good.
THRESHOLD = 0.7
#: Byte values whose shares are used: upper case, digits, ends of sentences, other ASCII signs, white space, letters beyond ASCII.
BYTE_CLASSES = [range(65, 91), range(48, 58), b".,;:?'-()\"", b"!#$%&*+/<=>@[\\]^_`{|}~", b" \t\r\n", range(128, 256)]
MEMBERS = np.array([[b in kind for b in range(256)] for kind in BYTE_CLASSES], dtype=float)
N_STATISTICS = len(BYTE_CLASSES) + 5


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of one whole text; a null or blank text has those of no words."""
    text = text or ""
    words = text.split()
    raw = np.frombuffer(text.encode(errors="replace"), dtype=np.uint8)
    shares = MEMBERS @ np.bincount(raw, minlength=256) / max(len(raw), 1)
    n = max(len(words), 1)
    return np.concatenate([np.sqrt(shares), [
        np.log1p(len(words)),
        np.log1p(sum(map(len, words)) / n),
        # Distinct words fall with length even in good text, so compare with a power of the count.
        np.log(max(len(set(words)), 1) / n**0.85),
        sum(map(str.isupper, words)) / n,
        sum(1 for w in words if not w[-1].isalnum() and w[-1] not in ".,") / n,
    ]])


@dataclass(frozen=True)
class Discriminant:
    """Per class (0 junk, 1 good): mean, inverse Cholesky factor of the covariance, and the log-density's constant."""

    means: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        away = np.einsum("cij,ncj->nci", self.inverse_factors, rows[:, None, :] - self.means)
        density = self.constants - 0.5 * (away**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -500, 500)))


def fit(docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Fits the discriminant on all documents that ``labels`` (doc_id, quality 0 or 1) covers.

    Rows with other or null labels or ids are ignored; each matching pair of
    rows counts. Only sums of statistics and of their products reach the
    driver. Raises ValueError unless both classes occur.
    """

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = N_STATISTICS + 1
        total = np.zeros((2, width, width))
        for batch in batches:
            for label, part in batch.groupby("quality"):
                rows = np.column_stack([np.ones(len(part)), np.stack(part["x"].to_numpy())])
                total[int(label)] += rows.T @ rows
        label, i, j = np.indices(total.shape).reshape(3, -1)
        yield pd.DataFrame({"label": label, "i": i, "j": j, "total": total.ravel()})

    known = labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int")).where("quality in (0, 1)")
    described_docs = docs.select("doc_id", described.asNondeterministic()("text").alias("x"))
    rows = described_docs.join(known, F.col("doc_id") == F.col("labelled")).select("quality", "x")
    sums = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for row in rows.mapInPandas(moments, "label int, i int, j int, total double").groupBy("label", "i", "j").agg(F.sum("total").alias("total")).collect():
        sums[row.label, row.i, row.j] = row.total
    return _from_moments(sums)


def _from_moments(sums: np.ndarray) -> Discriminant:
    counts = sums[:, 0, 0]
    if not counts.all():
        raise ValueError("labels of both classes are needed")
    means = sums[:, 0, 1:] / counts[:, None]
    own = sums[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = (own * counts[:, None, None]).sum(axis=0) / counts.sum()
    size = pooled.shape[0]
    shrunk = (1 - POOLED - SPHERE) * own + POOLED * pooled + SPHERE * (np.trace(pooled) / size + 1e-6) * np.eye(size)
    factors = np.linalg.cholesky(shrunk)
    log_volume = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - log_volume)


def score(model: Discriminant, text: Column) -> Column:
    """The score of each whole text, from 0 (junk) to 1 (good)."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack([statistics(x) for x in texts])) if len(texts) else [], dtype=float)

    return scored.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from the fit, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_from(spark: SparkSession, sf_dir: str) -> Discriminant:
    """The discriminant of the labelled ``documents`` in ``sf_dir``, without those held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    return fit(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores every document by a discriminant that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(fit_from(spark, sf_dir), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
