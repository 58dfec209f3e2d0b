"""Skew-safe medians, heavy hitters and components against brute force."""

import random
import statistics
from collections import Counter


from deedstar.operators.clusters import parcel_clusters
from deedstar.operators.quantiles import exact_median
from deedstar.operators.sketches import heavy_hitters


def test_exact_median_with_a_hot_group(spark):
    # Random values made up for the test; one group holds most rows.
    rng = random.Random(3)
    rows = [("hot", rng.randint(1, 500)) for _ in range(30000)]
    rows += [(f"g{i % 40}", rng.randint(1, 10**6)) for i in range(3001)]
    rows += [(None, 5), (None, 7), ("tie", 4), ("tie", 4), ("tie", 9), ("tie", 4)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(6)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert got == {g: float(statistics.median(vs)) for g, vs in groups.items()}


def test_heavy_hitters_bounds(spark):
    rng = random.Random(5)
    keys = ["hot"] * 3000 + ["warm"] * 150 + ["cool"] * 80 + [f"k{rng.randint(0, 4000)}" for _ in range(6770)]
    keys += [None] * 100
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(5)
    n = len(keys)
    exact = Counter(k for k in keys if k is not None)
    got = {r.key: r.estimated_rows for r in heavy_hitters(df, 0.01).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert 0 <= exact[key] - est <= 0.001 * n


def test_components_match_brute_force(spark):
    rng = random.Random(11)
    edges = {(f"p{rng.randint(0, 60):02d}", f"a{rng.randint(0, 50)}") for _ in range(70)}
    nodes = [(f"p{i:02d}",) for i in range(70)]
    edf = spark.createDataFrame(sorted(edges), "property_id string, address string")
    got = {r.property_id: r.label for r in parcel_clusters(edf, spark.createDataFrame(nodes, "property_id string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, a in edges:
        parent[find(p)] = find(a)
    groups = {}
    for (p,) in nodes:
        groups.setdefault(find(p), []).append(p)
    expected = {p: min(members) for members in groups.values() for p in members}
    assert got == expected
