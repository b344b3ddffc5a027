"""Targets against a plain calculation, and sums against all subsets of small document sets."""

import itertools

import numpy as np
import pytest

from warnlens.llm import source_mix

SCHEMA = "doc_id long, source string, text string"


def plain_targets(sizes, weights, share):
    """Share out by weight and hand on what exceeds twice a size, until nothing does."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        left = total - sum(2 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


def documents(seed=1):
    pick = np.random.default_rng(seed)
    rows = [(i, ["b", "a", "é", "Z", None][i % 5], " ".join(["w"] * int(pick.integers(1, 60)))) for i in range(600)]
    rows += [(1000 + i, "hot", "five words of equal length") for i in range(900)]
    rows += [(3000, "a", None), (3001, "blank", " \t"), (3002, "long", "word " * 90_000), (3003, "hot", "x\x0by\xa0z"),
             (1, "b", "same key"), (1, "b", "same key"), (None, "b", "no key")]
    return rows


@pytest.fixture(scope="module")
def mixed(spark):
    return source_mix.mix_sources(spark.createDataFrame(documents(), SCHEMA)).toPandas()


def test_targets_and_sums(mixed):
    sizes = {s: 0 for _, s, _ in documents()}
    for _, source, text in documents():
        sizes[source] += len((text or "").encode().split())
    want = plain_targets(sizes, source_mix.WEIGHTS, source_mix.SHARE)
    assert len(mixed) == len(documents())
    assert (mixed["taken"] <= 2 * mixed["size"]).all() and (mixed["taken"] % mixed["size"].clip(lower=1) == 0).all()
    for source, rows in mixed.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert (rows["source_size"] == sizes[source]).all()
        assert np.allclose(rows["target"], want[source])
        shortest = rows.loc[rows["size"] > 0, "size"].min() if sizes[source] else 0
        assert abs(rows["taken"].sum() - want[source]) <= shortest / 2 + 1e-6, source


def test_reruns_agree_for_other_partitions(spark, mixed):
    again = source_mix.mix_sources(spark.createDataFrame(documents()[::-1], SCHEMA).repartition(7)).toPandas()
    order = ["doc_id", "source", "size", "taken"]
    a, b = (m[order].sort_values(order).reset_index(drop=True) for m in (mixed, again))
    assert a.equals(b)


def test_nearest_sum_against_all_subsets():
    pick = np.random.default_rng(7)
    for _ in range(200):
        lengths = np.unique(pick.integers(1, 40, 4))
        counts = pick.integers(0, 4, len(lengths))
        budget = float(pick.uniform(0, 1.2 * (lengths @ counts) + 1))
        taken = source_mix.nearest_sum(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        best = min(abs(np.dot(lengths, c) - budget) for c in itertools.product(*(range(n + 1) for n in counts)))
        assert abs(lengths @ taken - budget) <= best + 0.5


def test_long_and_short_documents_keep_their_shares():
    lengths, counts = np.array([100, 1000, 10_000]), np.array([5000, 500, 50])
    taken = source_mix.fill(lengths, counts, 0.5 * float(lengths @ counts))
    assert lengths @ taken == 0.5 * (lengths @ counts)
    assert np.allclose(taken / counts, 0.5, atol=0.06)


def test_empty_table_and_clashing_columns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert source_mix.mix_sources(none).count() == 0
    clash = spark.createDataFrame([(1, "a", "one two", 5, 7, "x")], SCHEMA + ", size int, slot int, place string")
    assert source_mix.mix_sources(clash).first().asDict() == {
        "doc_id": 1, "source": "a", "size": 2, "source_size": 2, "target": 3.0, "taken": 2}
