"""Small hand-written cases for incidents, faults, series, profiles and published results.

All rows are made up for the tests.
"""

import json
from datetime import timedelta

import pytest

from fixtures import at, frames, golden_rows, write_tables
from stormline.operators import decode
from stormline.plans import curation, envelope, incidents, jobs, records, station
from stormline.sources.records import ALERTS_TOPIC, CONSUMER_OFFSETS_SCHEMA, READINGS_TOPIC


def reading(offset, ts, key="WS1", location="Lisboa", temperature=50.0):
    value = json.dumps({"location": location, "temperature": temperature})
    return (READINGS_TOPIC, key, value, ts, 0, offset)


def alert(offset, ts, key="WS1", location="Lisboa", kind="red"):
    return (ALERTS_TOPIC, key, json.dumps({"location": location, "type": kind}), ts, 0, offset)


def decoded(spark, readings, alerts):
    r, a = frames(spark, readings, alerts)
    return decode.readings(r), decode.alerts(a)


def test_touching_red_zones_are_one_episode(spark):
    r, a = decoded(spark, [reading(1, at(9, 0), temperature=40.0), reading(1, at(9, 0), temperature=40.0),
                           reading(2, at(13, 0), key=None), reading(3, at(13, 0, 1))],
                   [alert(1, at(10, 0)), alert(2, at(12, 0), key=None), alert(3, at(14, 0, 0, 1)),
                    alert(4, at(11, 0), kind="green")])
    rows = [tuple(row) for row in incidents.red_zone_episodes(r, a).select(
        "n_alerts", "n_readings", "n_stations", "min_temperature").orderBy("starts_at").collect()]
    assert rows == [(2, 2, 1, 40.0), (1, 1, 1, 50.0)]


def test_reading_on_a_fence_is_no_fault(spark):
    values = [10.0, 10.0, 20.0, 20.0, 50.0, 50.5, -20.5]
    r, _ = decoded(spark, [reading(i, at(10, i), temperature=v) for i, v in enumerate(values)], [])
    # Sorted: -20.5 10 10 20 20 50 50.5; the quartiles are ranks 2 and 6, so the range is 40.
    assert incidents.sensor_fault_readings(r).count() == 0
    faults = incidents.sensor_fault_readings(r, k=0.0).collect()
    assert sorted(f["temperature"] for f in faults) == [-20.5, 50.5]


def test_gaps_are_filled_on_a_line(spark):
    r, _ = decoded(spark, [reading(1, at(10, 5)), reading(2, at(13, 5), temperature=56.0)], [])
    rows = incidents.hourly_series_filled(r).orderBy("window_start").collect()
    assert [(row["n"], row["average"]) for row in rows] == [(1, 50.0), (0, 52.0), (0, 54.0), (1, 56.0)]


@pytest.mark.parametrize("size,slide", [(60, 60), (60, 25), (10, 30)])
def test_sliding_windows_match_plain_search(spark, size, slide):
    times = [at(10, 0), at(10, 29), at(10, 30), at(11, 10), at(12, 59)]
    r, a = decoded(spark, [reading(i, t, temperature=float(i)) for i, t in enumerate(times)],
                   [alert(1, at(10, 31)), alert(2, at(12, 50))])
    got = {row["window_start"].timestamp(): (row["n"], row["average"]) for row in incidents.rolling_red_station_avg(
        r, a, timedelta(minutes=size), timedelta(minutes=slide)).collect()}
    want, step = {}, slide * 60
    first = int(at(8, 0).timestamp()) // step * step
    for start in range(first, int(at(14, 0).timestamp()), step):
        held = [float(i) for i, t in enumerate(times) if start <= t.timestamp() < start + size * 60]
        if held and any(start <= t.timestamp() < start + size * 60 for t in (at(10, 31), at(12, 50))):
            want[start] = (len(held), sum(held) / len(held))
    assert got == want
    if size == slide:
        hourly = station.hourly_avg_red_station(r, a).collect()
        assert got == {row["window_start"].timestamp(): (row["n"], row["average"]) for row in hourly}


def test_profile_counts_types_and_missing_fields(spark):
    values = ['{"a": 1, "b": "1"}', '{"a": null}', '{"a": 1, "a": true}', '{}', '{"a": [1], "b": {"a": 2}}',
              '{"a": 1} {"a": 2}', "{'a': 1}", "[1]", None, "", '{"a": 1.5e3}']
    r, a = frames(spark, [(READINGS_TOPIC, "WS1", v, at(10, 0), 0, i) for i, v in enumerate(values)] * 2, [])
    got = {(row["field"], row["json_type"]): row["n"] for row in curation.payload_field_profile(r, a).collect()}
    assert got == {("a", "number"): 2, ("a", "null"): 1, ("a", "boolean"): 1, ("a", "array"): 1,
                   ("a", "missing"): 1, ("b", "string"): 1, ("b", "object"): 1, ("b", "missing"): 4}


def test_clean_rows_have_one_spelling(spark):
    r, a = frames(spark, [reading(1, at(10, 0), "ws1 ", "Évora"), reading(2, at(10, 0), "ws1 ", "Évora"),
                          reading(3, at(10, 1), None, "Évora "), reading(4, at(10, 2), "WS1", "ÉVORA")],
                  [alert(1, at(10, 0), "WS1", "évora", "RED ")])
    rows = curation.with_one_spelling(curation.cleaned_rows(r, a)).orderBy("topic", "offset").collect()
    assert [(x["offset"], x["station"], x["location"], x["type"]) for x in rows] == [
        (1, "WS1", "Évora", "red"), (1, "WS1", "Évora", None), (3, None, "Évora", None), (4, "WS1", "Évora", None)]


def test_first_commit_past_a_record_sets_its_delay(spark):
    r, a = frames(spark, [reading(i, at(10, 0)) for i in range(1000)], [])
    commits = [("g", READINGS_TOPIC, 0, 600, at(10, 1), None), ("g", READINGS_TOPIC, 0, 100, at(10, 2), None),
               ("g", READINGS_TOPIC, 0, 700, at(10, 3), None), ("idle", READINGS_TOPIC, 0, 0, at(10, 1), None),
               ("idle", READINGS_TOPIC, 7, 5, at(10, 1), None)]
    offsets = spark.createDataFrame(commits * 2, CONSUMER_OFFSETS_SCHEMA)
    got = {(x["group_id"], x["partition"]): (x["n_processed"], x["n_pending"], x["avg_delay_s"], x["max_delay_s"])
           for x in records.consumer_delay(offsets, r, a).collect()}
    assert got == {("g", 0): (700, 300, pytest.approx((600 * 60 + 100 * 180) / 700), 180.0),
                   ("idle", 0): (0, 1000, None, None), ("idle", 7): (0, 0, None, None)}


def test_published_results_unfold_to_the_envelope(spark, scratch):
    folder = write_tables(spark, scratch, *golden_rows())
    sent = jobs.publish_results_topic(spark, folder, topic="results").collect()
    assert {row["topic"] for row in sent} == {"results"}

    def known(row, value):
        start = row["window_start"] and int(row["window_start"].timestamp() * 1000)
        return row["query"], row["key"], start, json.dumps(value, sort_keys=True)

    unfolded = []
    for row in sent:
        value = json.loads(row["value"])
        assert value.pop("query") == row["query"]
        start = value.pop("window_start", None)
        unfolded.append((row["query"], row["key"], start, json.dumps(value, sort_keys=True)))
    want = [known(row, json.loads(row["value"])) for row in jobs.results_envelope(spark, folder).collect()]
    assert sorted(unfolded, key=str) == sorted(want, key=str)


def test_results_from_events_count_published_readings(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.events_to_results(spark, folder).collect()
    assert {row["query"] for row in rows} == set(envelope.OUTPUTS)
    events = spark.read.parquet(f"{folder}/station_events.parquet").where(
        "kind = 'reading' and celsius is not null and location is not null").select("event_id").distinct()
    counted = sum(json.loads(row["value"])["n"] for row in rows if row["query"] == "q01_readings_per_station")
    assert counted == events.count()
