"""Time-band operators against brute force on random small inputs.

Times sit on a minute grid so that exact band edges (60 minutes) and equal
times occur often; keys repeat and include nulls. All rows are made up.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from stormline.operators.bands import band_exists, band_pairs, band_stats

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BAND = dt.timedelta(minutes=60)

row = st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 400),
                st.integers(-20, 100))
rows = st.lists(row, min_size=0, max_size=25)


def _frames(spark, values, probes):
    v = spark.createDataFrame(
        [(k, BASE + dt.timedelta(minutes=m), float(t), 0, i) for i, (k, m, t) in enumerate(values)],
        "k string, ts timestamp, v double, partition int, offset long")
    p = spark.createDataFrame(
        [(k, BASE + dt.timedelta(minutes=m), 1, i) for i, (k, m, _) in enumerate(probes)],
        "k string, pts timestamp, partition int, offset long")
    return v, p


def _near(a, b):
    return abs(a - b) <= 60


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=rows, probes=rows)
def test_band_operators_match_brute_force(spark, values, probes):
    v, p = _frames(spark, values, probes)
    pairs = band_pairs(v.select("k", "ts", "v", "offset"),
                       p.select("k", "pts", p["offset"].alias("poffset")), ["k"], "ts", "pts")
    got_pairs = sorted((r["offset"], r["poffset"]) for r in pairs.collect())
    want_pairs = sorted((i, j) for i, (k, m, _) in enumerate(values)
                        for j, (pk, pm, _) in enumerate(probes)
                        if k is not None and k == pk and _near(m, pm))
    assert got_pairs == want_pairs

    near = band_exists(v, p.withColumnRenamed("pts", "ts"), ["k"])
    assert sorted(r["offset"] for r in near.collect()) == sorted({i for i, _ in want_pairs})

    stats = band_stats(v, p, ["k"], "v", probe_ts="pts")
    got = {r["offset"]: (r["_n"], r["_min"], r["_max"], r["_sum"]) for r in stats.collect()}
    for j, (pk, pm, _) in enumerate(probes):
        inside = [float(t) for (k, m, t) in values if k is not None and k == pk and _near(m, pm)]
        if pk is None:
            continue
        want = (len(inside), min(inside, default=None), max(inside, default=None),
                sum(inside) if inside else None)
        assert got[j] == want


def test_dense_hour_is_linear(spark):
    """A made-up hour of one key with 100,000 rows and one partner at its start."""
    rows = spark.range(100_000).selectExpr(
        "'a' AS k", "timestamp_micros(1704067200000000 + id * 30000) AS ts", "id")
    partner = spark.createDataFrame([("a", BASE)], "k string, ts timestamp")
    assert band_exists(rows, partner, ["k"], band=dt.timedelta(minutes=10), width=dt.timedelta(hours=1)).count() == 20_001


def test_near_rows_are_found_without_ordering_them(spark, capsys):
    rows = spark.createDataFrame([("a", BASE, 1)], "k string, ts timestamp, id int")
    near = band_exists(rows, rows.select("k", "ts"), ["k"])
    near.explain()
    assert "Window" not in capsys.readouterr().out
    assert near.collect() == rows.collect()
