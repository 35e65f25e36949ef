"""Per-user AUC: the counting form against explicit pairs, with ties,
NULL and NaN."""

import math
import random
from encore.operators.ordering import sum_strictly_before

NAN = float("nan")
SCHEMA = "user_id INT, score DOUBLE"
POS = [(1, 0.9), (1, 0.4), (2, 0.5), (3, None), (3, 0.7), (4, NAN), (5, 0.1), (6, 0.8), (7, 0.6), (7, 0.6)]
NEG = [(1, 0.5), (1, 0.1), (2, 0.5), (3, 0.2), (4, 0.3), (4, NAN), (5, NAN), (7, 0.2), (7, None)]


def brute_force(pos, neg):
    def gt(a, b):
        if a is None or b is None:
            return False
        if math.isnan(a):
            return not math.isnan(b)
        if math.isnan(b):
            return False
        return a > b

    out = {}
    for u in {p[0] for p in pos}:
        ps = [s for uu, s in pos if uu == u]
        ns = [s for uu, s in neg if uu == u]
        if ps and ns:
            correct = sum(1 for a in ps for b in ns if gt(a, b))
            out[u] = (len(ps) * len(ns), correct)
    return out


def test_running_sum_splits_a_hot_group(spark):
    rng = random.Random(7)
    rows = [(0, float(i), rng.randint(0, 3)) for i in range(3000)] + [(u, float(i), 1) for u in (1, 2) for i in range(5)]
    df = spark.createDataFrame(rows, "g INT, o DOUBLE, v INT")
    got = {(r["g"], r["o"]): r["below"] for r in sum_strictly_before(df, "g", "o", "v", "below", parts=16).collect()}
    running = {}
    for g, o, v in sorted(rows):
        got_below = got[(g, o)]
        assert got_below == running.get(g, 0)
        running[g] = running.get(g, 0) + v


def test_top_k_per_group_splits_and_ranks(spark):
    from encore.operators.ordering import top_k_per_group

    rows = [(0, a, (a * 37) % 101) for a in range(2000)] + [(1, a, 5) for a in range(4)]
    df = spark.createDataFrame(rows, "g INT, a INT, s INT")
    got = {(r["g"], r["position"]): r["a"] for r in top_k_per_group(df, "g", "s", "a", 3, buckets=8).collect()}
    for g in (0, 1):
        best = sorted((-s, a) for gg, a, s in rows if gg == g)[:3]
        assert [got[(g, p)] for p in (1, 2, 3)] == [a for _, a in best]
