import random

from pyspark.sql import functions as F

from depotlens.llm.source_mix import MixSettings, hypergeometric, mix_sources, mixed_documents, write_shards


def documents(spark, sizes):
    """``sizes``: source to word counts of its documents."""
    rows, doc_id = [], 0
    for source, counts in sizes.items():
        for n in counts:
            rows.append((doc_id, source, " ".join(["w"] * n) if n is not None else None))
            doc_id += 1
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def shared_out(sizes, weights, budget, limit):
    """Targets by repeated sharing of what capped sources leave."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = {}
    while True:
        free = [s for s in names if s not in capped]
        left = budget - sum(capped.values())
        goal = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if goal[s] > limit * sizes[s]]
        if not over:
            return capped | goal
        capped |= {s: limit * sizes[s] for s in over}


def test_targets_and_taken_words(spark):
    rng = random.Random(1)
    sizes = {s: [rng.randint(0, 60) for _ in range(n)] for s, n in [("a", 300), ("b", 20), ("é", 60), (None, 90), ("z", 5)]}
    sizes["b"] += [None, 400]
    rows = mix_sources(documents(spark, sizes)).collect()
    totals = {s: sum(n or 0 for n in v) for s, v in sizes.items()}
    expected = shared_out(totals, (3, 1, 2), 1.5 * sum(totals.values()), 2)
    assert len(rows) == sum(map(len, sizes.values()))
    for source, total in totals.items():
        mine = [r for r in rows if r.source == source]
        assert {r.source_size for r in mine} == {total}
        assert abs(mine[0].target - expected[source]) < 1e-6
        assert abs(sum(r.taken for r in mine) - expected[source]) <= 30
    assert all(r.taken <= 2 * r.size and r.taken == r.size * len(r.shards) for r in rows if r.size)


def test_reruns_agree_and_shards_are_even(spark):
    docs = documents(spark, {"a": [10] * 900, "b": [10] * 300})
    first, again = (sorted(map(tuple, mix_sources(d).select("doc_id", "taken").collect())) for d in (docs, docs.repartition(7)))
    assert first == again
    mixed = mixed_documents(docs.withColumn("mix_shard", F.lit("own")), MixSettings(levels=2))
    assert mixed.columns[:4] == ["doc_id", "source", "text", "mix_shard"]
    counts = [r["count"] for r in mixed.groupBy("mix_shard_").count().collect()]
    assert len(counts) == 4 and max(counts) < 1.5 * min(counts)
    parts = mixed.select(F.spark_partition_id().alias("p"), "mix_shard_", "mix_order", "doc_id").collect()
    for p in {r.p for r in parts}:
        rows = [r for r in parts if r.p == p]
        assert rows == sorted(rows, key=lambda r: (r.mix_shard_, r.mix_order))
    assert [r.doc_id for r in parts if r.p == parts[0].p] != sorted(r.doc_id for r in parts if r.p == parts[0].p)


def test_hypergeometric_draws_follow_the_distribution(spark):
    draws = spark.range(4000).select(
        hypergeometric(F.lit(50), F.lit(20), F.lit(10), (F.col("id") + 0.5) / 4000).alias("k")
    ).groupBy().agg(F.avg("k"), F.var_pop("k"), F.min("k"), F.max("k")).first()
    assert abs(draws[0] - 4) < 0.01 and abs(draws[1] - 10 * 0.4 * 0.6 * 40 / 49) < 0.02
    assert draws[2] >= 0 and draws[3] <= 10


def test_empty_table_and_texts_without_words(spark):
    assert mix_sources(documents(spark, {})).count() == 0
    assert {r.taken for r in mix_sources(documents(spark, {"a": [0, None]})).collect()} == {0}


def test_written_shards_hold_the_mix(spark, scratch):
    docs = documents(spark, {"a": [10] * 60, None: [5] * 40})
    mixed = mixed_documents(docs, MixSettings(levels=1))
    write_shards(mixed, f"{scratch}/mix")
    written = spark.read.parquet(f"{scratch}/mix")
    assert sorted(r.doc_id for r in written.collect()) == sorted(r.doc_id for r in mixed.collect())
