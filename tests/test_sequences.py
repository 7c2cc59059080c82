"""Sliced per-key sequences against a brute-force statement, including a hot key spread over slices."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from caudal.functions.exprs import MICROS_PER_DAY, MICROS_PER_HOUR
from caudal.operators.selection import middle_values, order_statistics
from caudal.operators.sequence import count_in_lookback, counts_upto, neighbours


def made_up_rows(n=400, seed=7):
    # Synthetic rows made up for the test: one hot key, repeated instants, a long time range.
    rng = random.Random(seed)
    base = datetime(2023, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        key = "HOT" if rng.random() < 0.5 else f"k{rng.randint(0, 15)}"
        ts = base + timedelta(hours=rng.randint(0, 24 * 200))
        if i % 17 == 0 and rows:
            ts = rows[-1][2]
        rows.append((f"id{i:04d}", key, ts))
    return rows


def test_neighbours_match_sorting(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "id string, k string, ts timestamp")
    got = {r.id: (r.prev_tie, r.next_tie) for r in neighbours(df, "k", "ts", "id", slice_micros=6 * MICROS_PER_HOUR).collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[2], r[0]))
        for i, r in enumerate(items):
            prev = items[i - 1][0] if i > 0 else None
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            assert got[r[0]] == (prev, nxt)


def test_lookback_counts_match_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "id string, k string, ts timestamp")
    lo, hi = MICROS_PER_DAY, 91 * MICROS_PER_DAY
    out = count_in_lookback(df, "k", "ts", "id", lo, hi, "c", slice_micros=3 * MICROS_PER_DAY)
    got = {r.id: r.c for r in out.collect()}
    for r in rows:
        want = sum(
            1 for o in rows
            if o[1] == r[1] and lo <= (r[2] - o[2]) / timedelta(microseconds=1) < hi
        )
        assert (got[r[0]] or 0) == want


def test_selection_matches_sorting(spark):
    rng = random.Random(3)
    # Values made up for the test: long runs of equal values, both signs, the whole range.
    values = [rng.choice([0, 0, 36_000_000_000_000, rng.randint(-50, 50), rng.randint(-(2**63), 2**63 - 1)]) for _ in range(3000)]
    rows = [(v, i % 3 or None) for i, v in enumerate(values)] + [(None, 1)] * 20
    df = spark.createDataFrame(rows, "v long, g int")
    assert order_statistics(df, "v", lambda n: [0, 1, n // 2, n - 1])[None] == [sorted(values)[k] for k in (0, 1, 1500, 2999)]
    by_group = order_statistics(df, "v", lambda n: [n // 4], by="g")
    assert by_group == {g: [sorted(v for v, h in rows if h == g and v is not None)[250]] for g in (None, 1, 2)}


def test_median_inside_a_long_run_of_equal_values(spark):
    for values in ([5] * 700 + [9] * 700, [1, *[7] * 5000, 8], [3], [4, 10]):
        df = spark.createDataFrame([(v,) for v in values], "v long")
        assert middle_values(df, "v") == (sorted(values)[(len(values) - 1) // 2], sorted(values)[len(values) // 2])
    assert middle_values(df.where("v is null"), "v") is None


def test_rows_are_shuffled_once_to_look_back(spark):
    df = spark.createDataFrame(made_up_rows(), "id string, k string, ts timestamp")
    out = count_in_lookback(df, "k", "ts", "id", MICROS_PER_DAY, 91 * MICROS_PER_DAY, "c")
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert out.columns == ["id", "k", "ts", "c"] and out.count() == df.count()


def test_counts_up_to_a_time_match_brute_force(spark):
    # Events and questions made up for the test: two kinds, equal times, a key without events, one without a time.
    rng = random.Random(5)
    events = [(rng.choice("ab"), rng.choice([None, *range(40)]), rng.choice("xy")) for _ in range(300)]
    probes = [(i, rng.choice("abc"), rng.randint(-5, 50)) for i in range(60)]
    found = counts_upto(spark.createDataFrame(events, "key string, us long, kind string"), spark.createDataFrame(probes, "id int, key string, us long"), ["x", "y"], slice_micros=7)
    want = {i: tuple(sum(k == key and kind == c and (t is None or t <= us) for k, t, kind in events) for c in "xy") for i, key, us in probes}
    assert {r.id: (r.x, r.y) for r in found.collect()} == want
