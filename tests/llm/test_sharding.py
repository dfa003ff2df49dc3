"""Shards are even, gapless and keep groups together."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from amity.llm.sharding import even_shards


def sharded(spark, rows, shards=8):
    df = spark.createDataFrame([(i, k, "x") for i, k in rows], "doc_id long, link long, _shard string")
    got = even_shards(df.drop("_shard").withColumn("other", F.lit(1)), shards).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    return {r.doc_id: r.shard for r in got}


def test_copies_share_a_shard_and_large_groups_split_little(spark):
    rows = [(i, i % 40 if i < 200 else None if i % 2 else i) for i in range(1003)]
    rows += [(2000 + i, 5_000) for i in range(500)]
    shard = sharded(spark, rows)
    groups = defaultdict(Counter)
    for i, k in rows:
        if k is not None:
            groups[k][shard[i]] += 1
    assert len(groups[5_000]) <= 5  # 500 documents need three shards of 188
    assert sum(len(groups[k]) > 1 for k in range(40)) <= 4


def test_groups_go_where_there_is_room(spark):
    # Eleven large groups, of which no three fit into one shard.
    rows = [(i, i % 11) for i in range(11 * 300)] + [(10_000 + i, None) for i in range(2700)]
    df = spark.createDataFrame(rows, "doc_id long, link long")
    groups = defaultdict(set)
    for r in even_shards(df).where("link is not null").collect():
        groups[r.link].add(r.shard)
    assert all(len(shards) == 1 for shards in groups.values())


def test_tables_smaller_than_the_shards(spark):
    assert sharded(spark, []) == {}
    assert len(sharded(spark, [(1, 7), (2, 7), (3, None)])) == 3
