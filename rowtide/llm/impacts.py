"""Exact search for the greatest inner products, by an index in order of impact.

A posting is one component of one vector. Its impact is the number of binary
digits of its size. :func:`index` deals all vectors to blocks and stores the
postings of a block by impact: one segment for each, greatest first. A search
adds up scores segment by segment. After each, the part of a vector that was not
read yet bounds how far its score can still move. Reading stops when these
bounds prove that only a few vectors can be among the results, or when no
segment is left. The exact scores of the vectors still possible decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm import vectors as V
from rowtide.llm.graph import saved

#: Queries scored together, and possible vectors for each of them at which reading stops.
QUERIES = 128
FEW = 64

#: Vectors scored exactly at once.
RESCORED = 1 << 16

#: Rounding errors of a sum of products, relative to the lengths of both vectors.
ROUNDING = 1e-9


def segments(block: pa.Table) -> pa.Table:
    """The postings of one block, one row for each impact; the first row also lists the block's ids."""
    matrix = V.matrix(block["vector"])
    ids = block["id"].to_numpy()
    impacts = np.frexp(np.abs(matrix).astype(np.float64))[1]
    found = []
    for impact in np.unique(np.append(impacts, 0))[::-1]:
        rows, dims = np.nonzero((impacts == impact) & (matrix != 0))
        found.append({"block": block["block"][0].as_py(), "impact": int(impact), "ids": [] if found else ids, "rows": rows, "dims": dims, "parts": matrix[rows, dims]})
    kinds = {"block": pa.int32(), "impact": pa.int32()} | dict.fromkeys(("ids", "rows", "dims", "parts"), pa.list_(pa.int64()))
    return pa.table({name: pa.array([x[name] for x in found], kind) for name, kind in kinds.items()})


def index(rows: DataFrame) -> tuple[DataFrame, int]:
    """The index of all ``rows`` (id long, vector array<long>), in the shared folder, and its number of blocks.

    Rows with a null id or vector take no part. Of rows with one id, that with the least vector does.
    """
    rows = saved(V.one_for_each_id(rows.where("id is not null and vector is not null"), ["vector"]))
    n = V.number_of_blocks(rows)
    kept = "block int, impact int, ids array<long>, rows array<long>, dims array<long>, parts array<long>"
    return saved(rows.withColumn("block", V.dealt("id", n)).groupBy("block").applyInArrow(segments, kept)), n


def likely(queries: np.ndarray, own: np.ndarray, read: list[np.ndarray], rest: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that hold the ``count`` best of each query.

    ``read`` holds the vectors' parts by descending impact, ``rest[k]`` the lengths of what is
    left after part ``k``, with room for rounding errors. ``own`` marks pairs to leave out.
    """
    scores = np.zeros(own.shape)
    lengths = np.linalg.norm(queries, axis=1)[:, None]
    for part, left in zip(read, rest):
        scores += queries @ part.T
        margin = lengths * left
        least = V.best(np.where(own, -np.inf, scores - margin), count).min(axis=1, keepdims=True)
        possible = (scores + margin >= least) & ~own
        if possible.sum() <= FEW * len(queries):
            break
    return np.nonzero(possible)


def search_block(queries: pa.Table, block: pa.Table, count: int) -> pa.Table:
    """The ``count`` best vectors of one block for each query, with exact scores."""
    block = block.sort_by([("impact", "descending")])
    ids = block["ids"].combine_chunks().flatten().to_numpy()
    asked, names = V.matrix(queries["vector"]) if len(queries) else np.zeros((0, 0), np.int64), queries["id"].to_numpy()
    flat = [[x.values.to_numpy() for x in block[name]] for name in ("rows", "dims", "parts")]
    width = max([asked.shape[1], *(int(d.max(initial=-1)) + 1 for d in flat[1])])
    asked = np.pad(asked, ((0, 0), (0, width - asked.shape[1])))
    whole, read = np.zeros((len(ids), width), np.int64), []
    for rows, dims, parts in zip(*flat):
        whole[rows, dims] = parts
        read.append(np.zeros(whole.shape))
        read[-1][rows, dims] = parts
    squares = np.array([(part**2).sum(axis=1) for part in read]).reshape(len(read), len(ids))
    left = squares[::-1].cumsum(axis=0)[::-1]
    rest = np.sqrt(np.vstack([left[1:], np.zeros((1, len(ids)))])) + ROUNDING * np.sqrt(left[:1]) if len(read) else left
    out = []
    for first in range(0, len(asked) if len(ids) else 0, QUERIES):
        some = slice(first, first + QUERIES)
        query, row = likely(asked[some].astype(np.float64), names[some, None] == ids, read, rest, count)
        score = np.concatenate([np.einsum("ij,ij->i", asked[some][query[k : k + RESCORED]], whole[row[k : k + RESCORED]]) for k in range(0, len(row), RESCORED)] or [np.zeros(0, np.int64)])
        order = np.lexsort((ids[row], -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        chosen = order[place < count]
        out.append((names[some][query[chosen]], ids[row[chosen]], score[chosen]))
    columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "id", "score"), columns)))


def search(indexed: DataFrame, n_blocks: int, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` vectors of the index with the greatest inner product with each query, itself left out.

    ``queries`` are (id long, vector array<long>) with unique ids. Returns query_id, rank (from 1), id
    and score; equal scores rank by id. A query gets fewer rows if the index has fewer others.
    Products of components missing in the shorter vector are 0. Scores must fit 64 bits.
    """
    queries = saved(V.one_for_each_id(queries.where("id is not null and vector is not null"), ["vector"]))
    n_parts = max(1, -(-queries.count() // V.PART_ROWS))
    asked = queries.withColumn("part", V.dealt("id", n_parts))
    found = V.search(asked, indexed, n_parts, n_blocks, lambda a, b: search_block(a.select(["id", "vector"]), b, count), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth row of ``embeddings``, the five others with the greatest inner product of whole numbers."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), V.whole_numbers(F.col("embedding")).alias("vector"))
    return search(*index(rows), rows.where("id % 50 = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
