"""A join of near-duplicate documents by the Jaccard similarity of their word shingles.

Method: every distinct shingle of a document is XOR-ed into one lane of a
parity sketch. A shingle that only one of two documents has changes one lane,
so the number of lanes in which their sketches differ is at most the size of
the sets' symmetric difference. Similar documents can differ in a quarter of
the smaller set's size at most; by the pigeonhole principle, among one lane more
than that, none of them empty, at least one is equal. Documents that share a
lane of the same size band are candidates, and their sets are compared exactly.

Shingles of passages that several documents share are left out of the first
sketch. The bound holds for what remains; only documents made mostly of such
passages need a second sketch of all their shingles.

Copies never meet pair by pair. In each lane all sets are compared with one
pivot, the set with most common and fewest rare shingles. Two sets that are both similar to
the pivot are linked through it. The others are compared with all sets of their
pivot, in blocks of bounded size: one matrix product counts what each two share,
so that sets travel once for a block and not once for a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.arrays import BYTE_CODES, GOLDEN, mix, row_blocks, text_bytes
from rowtide.llm.graph import KeyFilter, components, saved

#: Words of a shingle.
WORDS = 5
#: Least similarity of linked documents, in hundredths. The bounds below rest on it.
SIMILARITY = 80
#: Documents that must share a shingle before it counts as common.
COMMON_FROM = 8
#: Most sets, and shingles of sets, in a block of those that are compared with each other.
BLOCK_SETS, BLOCK_SHINGLES = 1 << 11, 1 << 22

BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
#: Hash parts of a byte in a word: a random number times a power for its place.
CODES = BYTE_CODES[LOWER]
PLACES = np.cumprod(np.full(4096, GOLDEN))
ORDER = np.cumprod(np.full(WORDS, np.uint64(0xD6E8FEB86659FD93)))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of the shingles of each text.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    with fewer than five words is one shingle; one without words has none.
    """
    data, offsets = text_bytes(texts)
    inside = ~BLANKS[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    if len(at):
        letters = np.flatnonzero(inside)
        place = letters - np.repeat(at, np.diff(np.append(np.searchsorted(letters, at), len(letters))))
        parts = np.zeros(len(data), dtype=np.uint64)
        parts[letters] = CODES[data[letters]] * PLACES[place & (len(PLACES) - 1)] + (place >> 12).astype(np.uint64)
        words = mix(np.add.reduceat(parts, at))
    else:
        words = np.zeros(0, dtype=np.uint64)
    bounds = np.searchsorted(at, offsets)
    rolled = np.zeros(max(len(words) - WORDS + 1, 0), dtype=np.uint64)
    for k in range(WORDS):
        rolled += words[k : k + len(rolled)] * ORDER[k]
    rolled = mix(rolled)
    for first, last in zip(bounds[:-1], bounds[1:]):
        n = last - first
        if n >= WORDS:
            own = np.sort(rolled[first : last - WORDS + 1])
            yield own[np.append(True, own[1:] != own[:-1])]
        else:
            yield mix((words[first:last] * ORDER[:n]).sum(keepdims=True) + np.uint64(n)) if n else np.zeros(0, dtype=np.uint64)


def identity(shingles: np.ndarray, common: KeyFilter) -> int:
    """A number that stands for all documents with this set.

    Eight bits say how much rare shingles outweigh common ones, so that the
    least number in a group of copies is near its middle; 55 bits are a hash.
    """
    n = max(len(shingles), 1)
    band = 1 << (n.bit_length() - 1)
    weight = 64 * (2 * band + 2 * len(_rare(shingles, common)) - len(shingles)) // band
    return weight << 55 | xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 9


def _rare(shingles: np.ndarray, common: KeyFilter) -> np.ndarray:
    return shingles[~common.has(shingles)]


def _short(shingles: np.ndarray) -> np.ndarray:
    """The set in half the space: 32 bits of each hash.

    Two different shingles of a pair of sets agree so seldom that it would take
    a pair right at the threshold to notice.
    """
    return (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _lanes(shingles: np.ndarray, lanes: int, needed: int, kind: int) -> np.ndarray:
    """Keys of the first ``needed`` lanes that hold shingles."""
    # Lanes rise with the sorted hashes.
    lane = (shingles >> np.uint64(32)) * np.uint64(lanes) >> np.uint64(32)
    firsts = np.flatnonzero(np.diff(lane, prepend=np.uint64(lanes)))[:needed + 1]
    if not len(firsts):
        return np.zeros(0, dtype=np.uint64)
    values = np.bitwise_xor.reduceat(shingles, firsts)[:needed]
    sketch = mix(np.array([2 * lanes + kind], dtype=np.uint64))
    return mix(values ^ mix(lane[firsts[:needed]] + sketch))


def lane_keys(shingles: np.ndarray, common: KeyFilter) -> np.ndarray:
    """Keys of which any similar document has at least one too.

    Size bands start at powers of two; a document whose partners may be in the
    next band gets keys there as well. If the lanes of one sketch that hold
    shingles are too few for the bound, another sketch adds its keys: of all
    shingles, and then with a lane for each shingle.
    """
    n = len(shingles)
    if not n:
        return shingles
    needed = n // 4 + 1
    rare = _rare(shingles, common)
    band = 1 << (n.bit_length() - 1)
    keys = []
    for lanes in (band, 2 * band) if 5 * n >= 8 * band else (band,):
        for kind, chosen in enumerate((rare, shingles)):
            keys.append(_lanes(chosen, lanes, needed, kind))
            if len(keys[-1]) >= needed:
                break
        else:
            keys.append(mix(shingles ^ np.uint64(lanes)))
    return np.concatenate(keys)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Blocks of rows with the shingle sets of their ``text``."""
    for batch in batches:
        sizes = np.asarray(pa.compute.binary_length(batch["text"]).fill_null(0), dtype=np.int64)
        for run in row_blocks(sizes, 1 << 20):
            part = batch.slice(*run)
            yield part, list(shingle_sets(part["text"]))
        # Workers live on after a task, so free memory goes back now.
        pa.default_memory_pool().release_unused()


def _common_shingles(docs: DataFrame) -> KeyFilter:
    """A filter that passes the shingles of at least ``COMMON_FROM`` documents, and few others.

    All shingles are counted, by 32 bits of their hashes, in 1,024 ranges of
    these. Which ones pass has no effect on results, only on how many
    documents are compared.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches):
            values = np.sort(np.concatenate([np.zeros(0, np.uint64), *sets]).astype(np.uint32))
            ranges, firsts = np.unique(values >> 22, return_index=True)
            slices = pa.ListArray.from_arrays(pa.array(np.append(firsts, len(values)), pa.int32()), pa.array(values.view(np.int32)))
            yield pa.record_batch({"range": pa.array(ranges, pa.int32()), "shingles": slices})

    def repeated(part: pa.Table) -> pa.Table:
        values, counts = np.unique(part["shingles"].combine_chunks().flatten().to_numpy().view(np.uint32), return_counts=True)
        return pa.table({"shingle": values[counts >= COMMON_FROM].astype(np.int64)})

    ranges = docs.select("text").mapInArrow(dealt, "range int, shingles array<int>")
    return KeyFilter(saved(ranges.groupBy("range").applyInArrow(repeated, "shingle long")), "shingle", 27)


def _shared(sets: pa.ListArray, some: np.ndarray) -> np.ndarray:
    """How many shingles each of ``some`` of the sets shares with each set."""
    values = sets.flatten().to_numpy()
    rows = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))
    _, columns, counts = np.unique(values, return_inverse=True, return_counts=True)
    order = np.argsort(columns, kind="stable")
    order = order[counts[columns[order]] > 1]
    rows, columns = rows[order], (np.cumsum(counts > 1) - 1)[columns[order]]
    shared = np.zeros((len(some), len(sets)), dtype=np.float32)
    for first in range(0, columns[-1] + 1 if len(columns) else 0, 1024):
        part = slice(*np.searchsorted(columns, [first, first + 1024]))
        holds = np.zeros((len(sets), min(1024, columns[-1] + 1 - first)), dtype=np.float32)
        holds[rows[part], columns[part] - first] = 1
        shared += holds[some] @ holds.T
    return shared


def _trees(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each connected part of a matrix of links."""
    left = linked.any(axis=1)
    while left.any():
        rows, before = np.arange(len(left)) == left.argmax(), 0
        while rows.sum() > before:
            before = rows.sum()
            columns = linked[rows].any(axis=0)
            rows = linked[:, columns].any(axis=1)
        yield np.flatnonzero(rows), np.flatnonzero(columns)
        left &= ~rows


def _links_apart(block: pa.Table) -> pa.Table:
    """Links that connect the similar sets of a block of which one at least is not similar to the pivot."""
    ids, near = block["a"].to_numpy(), block["linked"].to_numpy()
    sets, apart = block["shingles"].combine_chunks(), np.flatnonzero(~near)
    sizes = np.diff(sets.offsets.to_numpy())
    shared = _shared(sets, apart)
    linked = shared * 100 >= (sizes[apart][:, None] + sizes - shared) * SIMILARITY
    linked[np.arange(len(apart)), apart] = False
    # All sets similar to the pivot are linked already, so they count as one, the pivot.
    linked = np.column_stack([linked[:, near].any(axis=1), linked[:, apart]])
    others = np.append(block["b"].to_numpy()[:1], ids[apart])
    links = [(np.append(ids[apart[rows]], others[columns[1:]]), others[columns[0]]) for rows, columns in _trees(linked)]
    return pa.table({"a": np.concatenate([ids[:0], *(a for a, _ in links)]), "b": np.repeat([b for _, b in links], [len(a) for a, _ in links]).astype(np.int64)})


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar sets among the ``members`` of all lanes (id, and the lane's pivot and last set)."""
    # With a pivot and one more set, a lane has no other pair.
    pairs = members.where("id <> pivot").groupBy(F.col("id").alias("a"), F.col("pivot").alias("b")).agg(F.max(F.col("id") != F.col("last")).alias("more"))
    others = members.where("id <> pivot and id <> last").select("last", "pivot").distinct()
    pairs = pairs.join(others.select(F.col("last").alias("a"), F.col("pivot").alias("b"), F.lit(True).alias("also")), ["a", "b"], "left")
    pairs = pairs.select("a", "b", F.coalesce("also", "more").alias("more"))
    one, other = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    n_a, n_b, shared = F.size("a_set"), F.size("b_set"), F.size(F.array_intersect("a_set", "b_set"))
    first = saved(pairs.join(other, "b").join(one, "a").select("a", "b", "more", n_a.alias("n"), (shared * 100 >= (n_a + n_b - shared) * SIMILARITY).alias("linked")))
    # Sets of a pivot are dealt over blocks, and each two blocks meet once.
    groups = first.where("more").groupBy("b").agg(F.count("*").alias("n_sets"), F.sum("n").alias("n_shingles"), F.every("linked").alias("done"))
    n_blocks = F.ceil(F.greatest(F.col("n_sets") / BLOCK_SETS, F.col("n_shingles") / BLOCK_SHINGLES))
    groups = groups.where("n_sets > 1 and not done").select("b", n_blocks.alias("n_blocks"))
    own = F.pmod(F.xxhash64("a"), "n_blocks")
    dealt = first.where("more").join(groups, "b").select("a", "b", "linked", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("met"))
    blocks = dealt.join(one, "a").select("a", "b", "linked", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), F.col("a_set").alias("shingles"))
    apart = blocks.groupBy("b", "low", "high").applyInArrow(_links_apart, "a long, b long")
    return first.where("linked").select("a", "b").unionByName(apart)


def similar_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's set as (doc_id, n_shingles, id), and components of similar sets as (node, component) of those ids."""
    context = docs.sparkSession.sparkContext
    common = context.broadcast(_common_shingles(docs))

    def keyed(only: KeyFilter | None = None):
        shared = only and context.broadcast(only)

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, sets in _sets(batches):
                own = [lane_keys(x, common.value) for x in sets]
                ids = np.repeat(np.array([identity(x, common.value) for x in sets], dtype=np.int64), [len(x) for x in own])
                own = np.concatenate(own)
                if shared:
                    kept = shared.value.has(own)
                    own, ids = own[kept], ids[kept]
                yield pa.record_batch({"lane": own.view(np.int64), "id": ids})

        return docs.select("text").mapInArrow(keys, "lane long, id long")

    lanes = saved(keyed().groupBy("lane").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last"))
    members = saved(keyed(KeyFilter(lanes, "lane", 25)).join(lanes, "lane").select("id", "pivot", "last").distinct())
    sought = context.broadcast(KeyFilter(members.select("id").distinct(), "id"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches):
            ids = np.array([identity(x, common.value) for x in sets], dtype=np.int64)
            wanted = sought.value.has(ids.view(np.uint64))
            wanted &= np.isin(np.arange(len(ids)), np.unique(ids, return_index=True)[1])
            own = [_short(x) if kept else None for x, kept in zip(sets, wanted)]
            yield pa.record_batch({"doc_id": part["doc_id"], "n_shingles": pa.array(map(len, sets), pa.int64()),
                                   "id": pa.array(ids), "shingles": pa.array(own, pa.list_(pa.int32()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = saved(docs.select("doc_id", "text").mapInArrow(listed, f"doc_id {kind}, n_shingles long, id long, shingles array<int>"))
    sets = rows.where("shingles is not null").select("id", "shingles").dropDuplicates(["id"])
    return rows.select("doc_id", "n_shingles", "id"), components(_links(members, sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups documents of which each is linked to another by a similarity of 0.8 or more.

    Returns doc_id, n_shingles (size of the set of five-word shingles) and
    component_id, the smallest doc_id that links reach. Texts without words
    are linked with nothing. Rows with a null doc_id get the component of
    their text, if another document is in it; rows that repeat a doc_id are
    documents of their own. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows, nodes = similar_sets(docs)
    # Ids of sets are summed up first, so that a large group of copies is one row.
    sets = rows.where("n_shingles > 0").groupBy("id").agg(F.min("doc_id").alias("least"))
    classes = sets.join(nodes, F.col("id") == F.col("node"), "left").select("id", "least", F.coalesce("component", "id").alias("component"))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    placed = classes.join(smallest, "component").select("id", "component_id")
    return rows.join(placed, "id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
