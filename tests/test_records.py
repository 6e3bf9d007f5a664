"""Record-level jobs: round trips, idempotent writes, approximations within their bounds."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fixtures import at, frames, golden_rows
from stormline.operators import decode
from stormline.plans import envelope, jobs, records, station, tables
from stormline.session import bound_shuffled_tasks
from stormline.sources.records import ALERTS_TOPIC, ENVELOPE_SCHEMA, READINGS_TOPIC, STATION_EVENTS_SCHEMA, read_records
from stormline.streaming.upsert import merge_batch, read_version


def _sorted(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_published_events_decode_back(spark, scratch):
    # Made-up producer draws, including a repeated row, an odd kind and a null location.
    events = spark.createDataFrame([
        (1, "WS1", "Lisboa", "reading", 10, None, at(10, 0)),
        (1, "WS1", "Lisboa", "reading", 10, None, at(10, 0)),
        (2, "WS2", "Viseu", "alert", None, "red", at(10, 1)),
        (3, "WS3", None, "reading", -10, None, at(10, 2)),
        (4, "WS4", "Guarda", "heartbeat", None, None, at(10, 3)),
        (5, "WS5", "Guarda", "Reading", 3, None, at(10, 4)),
        (6, "WS6", "Leiria", "reading", None, None, at(10, 5)),
    ], STATION_EVENTS_SCHEMA)
    out = records.publish_station_events(events, f"{scratch}/topics")
    assert _sorted(out, "event_id", "topic") == [
        (1, "wx.station-readings"), (2, "wx.station-alerts"), (3, "wx.station-readings")]
    values = {r["event_id"]: json.loads(r["value"]) for r in out.collect()}
    assert values[1] == {"location": "Lisboa", "weatherStation": "WS1", "temperature": 50.0}
    assert values[3] == {"weatherStation": "WS3", "temperature": 14.0}
    envelopes = out.withColumn("partition", F.lit(0)).withColumn("offset", F.col("event_id"))
    back = decode.decode_readings(envelopes.where(F.col("topic") == "wx.station-readings"))
    assert _sorted(back, "station", "location", "temperature") == [("WS1", "Lisboa", 50.0)]
    alerts = decode.decode_alerts(envelopes.where(F.col("topic") == "wx.station-alerts"))
    assert _sorted(alerts, "station", "location", "type") == [("WS2", "Viseu", "red")]


def test_fahrenheit_conversion_order(spark):
    from stormline.functions.arithmetic import celsius_to_fahrenheit
    got = spark.range(-10, 41).select(celsius_to_fahrenheit(F.col("id")).alias("f")).collect()
    assert [r["f"] for r in got] == [(9.0 / 5.0) * c + 32 for c in range(-10, 41)]


def test_landing_twice_changes_nothing(spark, scratch):
    r, a = frames(spark, *golden_rows())
    path = f"{scratch}/landed"
    first = _sorted(records.land_records(r.unionByName(r), a, path), "topic", "offset", "day")
    again = _sorted(records.land_records(r, a, path), "topic", "offset", "day")
    assert first == again and len(first) == 13


def test_landing_cuts_a_busy_day_into_even_tasks(spark, scratch):
    # Made-up records: one on each of nine quiet days, and 391 within one day.
    rows = [(READINGS_TOPIC, "A", "{}", at(24 * day, 0), 0, day) for day in range(9)] \
        + [(READINGS_TOPIC, "A", "{}", at(24 * 9, i % 60), 0, i) for i in range(9, 400)]
    r = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    assert records.land_records(r.unionByName(r), r.limit(0), f"{scratch}/landed", rows_per_task=50).count() == 400
    stored = spark.read.parquet(f"{scratch}/landed").groupBy(F.input_file_name().alias("file")).count()
    assert stored.agg(F.max("count")).first()[0] <= 100


def test_copies_are_counted_after_the_shuffle(spark, capsys):
    r, a = frames(spark, *golden_rows())
    counts = records.replayed_rows_per_partition(r.unionByName(r), a)
    assert all(row["n_copies"] == (row["n_records"] if row["topic"] == READINGS_TOPIC else 0) for row in counts.collect())
    counts.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning(topic")


def test_envelope_holds_each_output(spark):
    r, a = frames(spark, *golden_rows())
    readings, alerts = decode.decode_readings(r), decode.decode_alerts(a)
    env = envelope.results_envelope(readings, alerts)
    q10 = {row["key"]: json.loads(row["value"]) for row in
           env.where(F.col("query") == "q10_avg_per_station").collect()}
    assert q10["WS1"] == {"n": 4, "total": 238, "average": 59.5}
    assert env.where(F.col("query") == "q07_coldest_red_alert").count() == 1
    lines = _sorted(envelope.result_log_lines(env).where(F.col("query").startswith("q03")), "line")
    assert ("3. Min ==== WS: WS3 minimum: 14.0",) in lines


def test_envelope_shuffles_readings_by_station_once(spark, scratch, capsys):
    r, a = frames(spark, *golden_rows())
    decode.decode_readings(r).write.parquet(f"{scratch}/readings")
    env = envelope.results_envelope(spark.read.parquet(f"{scratch}/readings"), decode.decode_alerts(a))
    assert {row["value"] for row in env.collect() if row["query"] == "q07_coldest_red_alert"} == {
        '{"station":"WS3","temperature":32.0}'}
    env.explain()
    ran = capsys.readouterr().out.split("== Initial Plan ==")[0]
    # Totals by station, totals by location, what is near alerts by location, and all that goes by station and hour.
    assert ran.count("FileScan parquet") == 4


def test_upsert_replay_changes_nothing(spark, scratch):
    path = f"{scratch}/table"
    schema = "query string, key string, window_start timestamp, value string"
    b0 = spark.createDataFrame([("q", "a", None, "1"), ("q", "b", None, "1")], schema)
    b1 = spark.createDataFrame([("q", "a", None, "2"), ("q", "c", None, "1")], schema)
    keys = ["query", "key", "window_start"]
    merge_batch(spark, path, b0, 0, keys)
    merge_batch(spark, path, b1, 1, keys)
    once = _sorted(read_version(spark, path, b0.schema), "key", "value")
    merge_batch(spark, path, b1, 1, keys)
    assert _sorted(read_version(spark, path, b0.schema), "key", "value") == once == [
        ("a", "2"), ("b", "1"), ("c", "1")]


def test_upsert_rewrites_only_touched_buckets(spark, scratch):
    path = f"{scratch}/buckets"
    want = {}

    def merge(batch, rows):
        merge_batch(spark, path, spark.createDataFrame(rows, "key long, value string"), batch, ["key"])
        want.update(rows)
        files = {str(f): f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
        assert _sorted(read_version(spark, path, schema), "key", "value") == sorted(want.items())
        return files

    schema = spark.createDataFrame([], "key long, value string").schema
    assert read_version(spark, path, schema).count() == 0
    first = merge(0, [(key, "old") for key in range(300)])
    second = merge(1, [(7, "new")])
    assert first.items() <= second.items() and len(second) == len(first) + 1
    third = merge(2, [(7, "newer")])
    assert len(third) == len(second) and len(third.items() - second.items()) == 1
    merge_batch(spark, path, spark.createDataFrame([], schema), 3, ["key"])
    assert _sorted(read_version(spark, path, schema), "key", "value") == sorted(want.items())
    assert dict(_sorted(read_version(spark, path, schema, before=2), "key", "value"))[7] == "new"


def test_approximations_within_bounds(spark, data_dir):
    readings = tables.readings(spark, f"{data_dir}/sf0.01")
    est = {r["location"]: r["stations_estimate"] for r in
           records.approx_distinct_stations_per_location(readings).collect()}
    exact = {r["location"]: r["d"] for r in readings.where(F.col("station").isNotNull())
             .groupBy("location").agg(F.countDistinct("station").alias("d")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - d) <= 0.15 * d + 1 for k, d in exact.items())
    q = {r["station"]: r for r in records.approx_temperature_quantiles(readings).collect()}
    temps = {}
    for row in decode.decode_readings(tables.reading_records(spark, f"{data_dir}/sf0.01")) \
            .where(F.col("station").isNotNull()).select("station", "temperature").collect():
        temps.setdefault(row["station"], []).append(row["temperature"])
    for s, values in temps.items():
        values.sort()
        n = len(values)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q[s][name]]
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks), (s, name)


def test_late_records_law(spark, data_dir):
    out = records.late_records_per_partition(
        tables.reading_records(spark, f"{data_dir}/odd"), tables.alert_records(spark, f"{data_dir}/odd"))
    for row in out.collect():
        assert 0 <= row["n_late"] < row["n"]


def test_counts_laws(spark, data_dir):
    readings = tables.readings(spark, f"{data_dir}/odd")
    alerts = tables.alerts(spark, f"{data_dir}/odd")
    total = lambda df: df.agg(F.sum("n")).first()[0]
    assert total(station.readings_per_station(readings)) == \
        total(station.readings_per_location(readings))
    assert total(station.alerts_per_station(alerts)) == total(station.alerts_per_type(alerts))
    exact = {r["station"]: r["average"] for r in station.exact_avg_per_station(readings).collect()}
    lowest = {r["station"]: r["min_temperature"] for r in station.min_per_station(readings).collect()}
    for row in station.truncated_avg_per_station(readings).collect():
        if lowest[row["station"]] >= 0:
            assert 0 <= exact[row["station"]] - row["average"] < 1


def _brute_fold(rows):
    import math
    out = {}
    for station, ts, partition, offset, t in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        n, total = out.get(station, (0, 0))
        out[station] = (n + 1, math.trunc(total + t))
    return out


def test_exact_fold_matches_sequential_fold(spark, scratch):
    from stormline.plans import fold
    # Made-up readings whose running totals cross zero, so truncation and floor differ.
    temps = {"A": [-0.5, 10.0, -0.5, -12.25, 3.5, -1.5, 0.0, -0.75],
             "B": [10.0, -0.5, 20.5, -30.75, 1.25],
             "C": [5.0, 6.5]}
    rows = []
    for station, values in temps.items():
        for i, t in enumerate(values):
            # Spread over several hours so the fold crosses hour boundaries.
            rows.append((station, at(10 + i % 4, i), 0, len(rows), t))
    readings = spark.createDataFrame(
        [(s, "L", t, ts, p, o) for s, ts, p, o, t in rows],
        "station string, location string, temperature double, ts timestamp, partition int, offset long")
    got = {r["station"]: (r["n"], r["total"]) for r in
           fold.exact_fold_avg(readings, f"{scratch}/fold").collect()}
    assert got == _brute_fold(rows)
    assert got["A"][1] != sum(__import__("math").floor(t) for t in temps["A"])


def test_exact_fold_on_odd_tables(spark, data_dir, scratch):
    from stormline.plans import fold
    readings = decode.decode_readings(tables.reading_records(spark, f"{data_dir}/odd")) \
        .where(F.col("station").isNotNull())
    rows = [(r["station"], r["ts"], r["partition"], r["offset"], r["temperature"])
            for r in readings.collect()]
    got = {r["station"]: (r["n"], r["total"]) for r in
           fold.exact_fold_avg(readings, f"{scratch}/fold").collect()}
    assert got == _brute_fold(rows)


def _tables(spark, scratch):
    """Made-up records of one station as stored tables."""
    for name, topic, field in (("reading_records", READINGS_TOPIC, '"temperature": 5'), ("alert_records", ALERTS_TOPIC, '"type": "red"')):
        rows = [(topic, "A", f'{{"location": "L", {field}}}', at(1, minute), 0, minute) for minute in range(3)]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job, folder", [(jobs.result_log_lines, "result_log"), (jobs.audit_input_log, "audit_log")])
def test_logged_lines_are_made_once(spark, scratch, job, folder):
    lines = job(spark, _tables(spark, scratch))
    assert lines.count() > 0
    # What is returned is read from what was stored, not worked out from the records again.
    assert all(f"/{folder}/" in file for file in lines.inputFiles())


def test_shuffles_are_cut_finer_for_larger_tables(spark):
    pieces = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(pieces, None)
    try:
        bound_shuffled_tasks(spark, 500)
        assert int(spark.conf.get(pieces)) >= 5000
        bound_shuffled_tasks(spark, 1)
        assert int(spark.conf.get(pieces)) >= 5000
    finally:
        spark.conf.unset(pieces) if before is None else spark.conf.set(pieces, before)


def test_a_table_with_a_split_for_every_core_is_not_spread(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    _tables(spark, scratch)
    records_ = spark.read.parquet(f"{scratch}/reading_records.parquet")
    for _ in range(cores):
        records_.coalesce(1).write.mode("append").parquet(f"{scratch}/many")
    assert read_records(spark, f"{scratch}/many").rdd.getNumPartitions() == cores


def test_decoded_records_are_stored_without_repeats(spark, scratch):
    readings = jobs.decode_readings(spark, _tables(spark, scratch))
    stored = spark.read.parquet(readings.inputFiles()[0].rsplit("/", 1)[0])
    assert not {"station", "ts"} & set(stored.columns)
    assert _sorted(readings, "station", "ts", "offset") == _sorted(
        stored.select(F.col("key").alias("station"), F.col("timestamp").alias("ts"), "offset"), "station", "ts", "offset")


def test_running_counts_order_the_rows_once(spark, scratch, capsys):
    log = jobs.changelog_avg_per_station(spark, _tables(spark, scratch))
    log.explain()
    # One window over the readings, one over the totals of their hours.
    assert capsys.readouterr().out.count("- Window [") == 2
    assert _sorted(log, "offset", "n", "total") == [(0, 1, 5), (1, 2, 10), (2, 3, 15)]


def test_health_report_parses_payloads_once(spark, scratch, capsys):
    report = jobs.topic_health_report(spark, _tables(spark, scratch))
    report.explain()
    assert "from_json" not in capsys.readouterr().out
    # The records name no station, so their keys match none.
    assert _sorted(report, "topic", "n_records", "n_key_mismatch", "n_resent") == [(ALERTS_TOPIC, 3, 3, 0), (READINGS_TOPIC, 3, 3, 0)]
