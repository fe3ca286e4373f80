from pyspark.sql import functions as F

from rowtide.sinks import keyed

SCHEMA = "id bigint, name string, pos array<bigint>, weight int"


def batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def live(spark, target):
    return sorted((r.id, r.name) for r in keyed.live_rows(spark, target, ["id"]).collect())


def test_upserts_deletes_and_stale_events(spark, scratch):
    target = f"{scratch}/t"
    tag = "run"
    keyed.upsert_batch(batch(spark, [(1, "a", [1], 1), (2, "b", [2], 1)]), target, ["id"], ["id", "name"], tag, 0)
    keyed.upsert_batch(batch(spark, [(1, "a", [3], -1), (2, "b2", [4], 1)]), target, ["id"], ["id", "name"], tag, 1)
    # A stale update of the deleted key arrives late; it must not revive it.
    keyed.upsert_batch(batch(spark, [(1, "old", [2], 1)]), target, ["id"], ["id", "name"], tag, 2)
    assert live(spark, target) == [(2, "b2")]
    # Replaying a committed batch changes nothing.
    assert keyed.upsert_batch(batch(spark, [(2, "zzz", [9], 1)]), target, ["id"], ["id", "name"], tag, 1) is False
    assert live(spark, target) == [(2, "b2")]


def test_compaction_keeps_rows_and_markers(spark, scratch):
    target = f"{scratch}/t"
    keyed.upsert_batch(batch(spark, [(1, "a", [1], 1), (3, "c", [1], 1)]), target, ["id"], ["id", "name"], "r", 0)
    keyed.upsert_batch(batch(spark, [(1, "a", [5], -1)]), target, ["id"], ["id", "name"], "r", 1)
    before = live(spark, target)
    keyed.compact(spark, target, ["id"])
    assert live(spark, target) == before == [(3, "c")]
    keyed.compact(spark, target, ["id"])
    assert live(spark, target) == before
    # Events after the compaction still apply by position against it.
    keyed.upsert_batch(batch(spark, [(1, "late", [4], 1), (3, "c2", [6], 1)]), target, ["id"], ["id", "name"], "r", 2)
    assert live(spark, target) == [(3, "c2")]
    assert keyed.stored_rows(spark, target).where(F.col("id") == 1).count() >= 1


def test_uncommitted_leftover_is_kept_and_ignored(spark, scratch):
    import os
    target = f"{scratch}/t"
    part = keyed.batch_part(target, "r", 0)
    # An attempt that died before committing: a folder with no _SUCCESS.
    os.makedirs(part)
    with open(f"{part}/leftover.txt", "w") as f:
        f.write("partial")
    keyed.upsert_batch(batch(spark, [(1, "a", [1], 1)]), target, ["id"], ["id", "name"], "r", 0)
    assert os.path.exists(f"{part}/leftover.txt")
    assert live(spark, target) == [(1, "a")]
    assert keyed.part_committed(spark, part)
    assert keyed.upsert_batch(batch(spark, [(1, "z", [9], 1)]), target, ["id"], ["id", "name"], "r", 0) is False
    assert live(spark, target) == [(1, "a")]


def test_any_batching_gives_the_same_live_rows(spark, scratch):
    import random

    from rowtide.operators.changelog import current_table
    rnd = random.Random(11)
    rows = []
    for pos in range(1, 60):
        key = rnd.choice([1, 1, 1, 2, 3, 4])  # key 1 is hot
        rows.append((key, f"v{pos}", [pos], rnd.choice([1, 1, -1])))
    want = sorted((r.id, r.name) for r in current_table(batch(spark, rows), "id").collect())
    for attempt in range(3):
        shuffled = rows[:]
        rnd.shuffle(shuffled)
        cuts = sorted(rnd.sample(range(1, len(rows)), 3))
        target = f"{scratch}/t{attempt}"
        for i, (a, b) in enumerate(zip([0] + cuts, cuts + [len(rows)])):
            keyed.upsert_batch(batch(spark, shuffled[a:b]), target, ["id"], ["id", "name"], "r", i)
        assert live(spark, target) == want
