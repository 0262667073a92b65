import heapq

from pyspark.sql import functions as F

from equimetrics.llm import mixing


def highest_quotients(targets, blocks):
    """Give the blocks one by one to the source with the highest quotient."""
    heap = [(-target, name, 0) for name, target in targets.items()]
    heapq.heapify(heap)
    given = dict.fromkeys(targets, 0)
    for _ in range(blocks):
        _, name, k = heapq.heappop(heap)
        given[name] += 1
        heapq.heappush(heap, (-targets[name] / (2 * k + 3), name, k + 1))
    return given


def test_blocks_follow_the_highest_quotients(spark):
    targets = {"a": 1000.0, "b": 333.3, "c": 70.1, "d": 20.0, "e": 0.0}
    rows = spark.createDataFrame(list(targets.items()), "name string, target double")
    granted = {r.name: r.n for r in rows.select("name", mixing.blocks_granted(F.col("target"), 50).alias("n")).collect()}
    assert granted == highest_quotients(targets, sum(granted.values()))


def test_targets_stop_at_the_limit_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("big", 900), ("small", 10), (None, 90)], "source string, source_size long")
    weights = spark.createDataFrame([("big", 1.0), ("small", 5.0), (None, 1.0)], "source string, weight double")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, weights).collect()}
    assert targets == {"small": 30.0, None: 270.0, "big": 700.0}


DOCS = [(i, "w " * (i % 50 + 1), f"s{i % 3}", "extra") for i in range(300)] + [
    (900, None, None, ""),
    (901, "one two", None, ""),
    (902, "", "s0", ""),
    (903, "word " * 9000, "s1", ""),
]
SCHEMA = "doc_id long, text string, source string, quota string"


def test_taken_words_meet_targets_and_limits(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    weights = spark.createDataFrame([("s0", 5.0), ("s1", 2.0), ("s2", 1.0), (None, 5.0)], "source string, weight double")
    rows = mixing.mix_quotas(docs, weights, seed=3, shard_words=2000).collect()
    assert len(rows) == len(DOCS)
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in ("s0", "s1", "s2"):
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.05 * own[0].target + 64
    again = mixing.mix_quotas(docs.repartition(7), weights, seed=3, shard_words=2000).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_documents_are_repeated_whole(spark):
    docs = spark.createDataFrame([(1, "a  b\tc", "s", ""), (2, "x y z", "s", ""), (3, "z", "s", ""), (4, "p q", "s", ""), (5, "", "s", "")], SCHEMA)
    quotas = spark.createDataFrame([(1, 3, 5), (2, 3, 1), (3, 1, 0), (4, 2, 6), (5, 0, 0)], "doc_id long, size long, taken long")
    mixed = mixing.mixed_documents(docs, quotas)
    assert mixed.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in mixed.collect()) == [(1, "a  b\tc")] * 2 + [(4, "p q")] * 3


def test_whole_documents_stay_near_the_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 90 + 1), f"s{i % 3}", "") for i in range(900)], SCHEMA)
    weights = spark.createDataFrame([("s0", 5.0), ("s1", 2.0), ("s2", 1.0)], "source string, weight double")
    quotas = mixing.mix_quotas(docs, weights, shard_words=3000)
    targets = {r.source: (r.target, r.source_size) for r in quotas.select("source", "target", "source_size").distinct().collect()}
    texts = {r.text for r in docs.collect()}
    words = dict.fromkeys(targets, 0)
    for row in mixing.mixed_documents(docs, quotas).collect():
        assert row.text in texts
        words[row.source] += len(row.text.split())
    for source, (target, size) in targets.items():
        assert abs(words[source] - target) <= 64 + 45 * (size // 3000 + 1)


def test_null_and_repeated_ids_get_their_own_share(spark):
    texts = [(None, "a b c"), (None, "d e"), (7, "f g h i"), (7, "j"), (7, "j"), (8, None)]
    docs = spark.createDataFrame([(i, text, "s", "") for i, text in texts], SCHEMA)
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    mixed = mixing.mix_documents(docs, weights, block_words=1)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.select("doc_id", "text").collect())) == sorted(map(str, docs.where("text IS NOT NULL").select("doc_id", "text").collect()))


def test_small_targets_are_met_over_many_shards(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "rare" if i % 2 else "main", "") for i in range(4000)], SCHEMA)
    weights = spark.createDataFrame([("rare", 0.003), ("main", 1.0)], "source string, weight double")
    mixed = mixing.mix_quotas(docs, weights, shard_words=1000, block_words=10).groupBy("source", "target").agg(F.sum("taken").alias("taken"))
    assert all(abs(r.taken - r.target) <= 5 for r in mixed.collect())


def test_shards_give_what_their_source_was_granted(spark):
    sizes = [5, 900, 1, 0, 30, 2000, 7, 64, 3]
    total = sum(sizes)
    rows = [(str(ratio), i, size, total, ratio * total) for ratio in (0.0, 0.01, 0.3, 1.0, 2.5, 2.99, 3.0) for i, size in enumerate(sizes)]
    shards = spark.createDataFrame(rows, "source string, shard long, shard_size long, source_size long, target double")
    given = mixing.shard_quotas(shards).collect()
    assert all(0 <= r.quota <= 3 * r.shard_size for r in given)
    for ratio in {r.source for r in given}:
        assert sum(r.quota for r in given if r.source == ratio) == min(int(float(ratio) * total / 64 + 0.5) * 64, 3 * total)


def test_empty_table(spark):
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    assert mixing.mix_quotas(spark.createDataFrame([], SCHEMA), weights).count() == 0
