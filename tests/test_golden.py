"""Golden expectations on the thirteen-event fixture, where each edge case shows."""

import pytest
from pyspark.sql import functions as F

from fixtures import at, frames, golden_rows
from stormline.operators import decode
from stormline.plans import station


@pytest.fixture(scope="module")
def decoded(spark):
    r, a = frames(spark, *golden_rows())
    return decode.readings(r), decode.alerts(a)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_counts(decoded):
    r, a = decoded
    assert rows(station.readings_per_station(r), "station", "n") == [
        ("WS1", 4), ("WS2", 1), ("WS3", 2), ("WS4", 1)]
    assert rows(station.readings_per_location(r), "location", "n") == [
        ("Coimbra", 1), ("Guarda", 2), ("Lisboa", 5)]
    assert rows(station.alerts_per_station(a), "station", "n") == [
        ("WS1", 3), ("WS2", 1), ("WS3", 1)]
    assert rows(station.alerts_per_type(a), "type", "n") == [("green", 1), ("red", 4)]


def test_extremes(decoded):
    r, _ = decoded
    assert rows(station.min_per_station(r), "station", "min_temperature") == [
        ("WS1", 33.8), ("WS2", 104.0), ("WS3", 14.0), ("WS4", 23.0)]
    assert rows(station.max_per_location(r), "location", "max_temperature") == [
        ("Coimbra", 33.8), ("Guarda", 32.0), ("Lisboa", 104.0)]


def test_interval_joins(decoded):
    r, a = decoded
    j1 = rows(station.interval_join_station(r, a), "alert_offset", "reading_offset")
    assert j1 == [(4, 1), (4, 2), (4, 5), (6, 1), (6, 2), (6, 5), (8, 10)]
    j2 = rows(station.interval_join_location(r, a), "alert_offset", "reading_offset")
    assert j2 == [(4, 1), (4, 3), (4, 5), (4, 9), (7, 2), (8, 10)]


def test_asof_running_average(decoded):
    r, a = decoded
    got = rows(station.asof_running_avg(r, a), "alert_offset", "average")
    assert got == [(4, 41.5), (6, 50.66666793823242), (12, 50.66666793823242)]


def test_only_hours_with_red_alerts_are_put_in_order(spark, capsys):
    # Made-up rows: a station's alerts before its first reading, at the time of one, and in an hour without any.
    readings = spark.createDataFrame(
        [("A", "x", 10.9, at(9, 0), 0, 1), ("A", "x", 20.5, at(10, 5), 0, 2), ("A", "x", 20.5, at(10, 5), 0, 2),
         ("A", "x", -0.5, at(10, 30), 0, 3), ("A", "x", 70.0, at(13, 0), 0, 4), (None, "x", 99.0, at(9, 0), 0, 5)],
        "station string, location string, temperature double, ts timestamp, partition int, offset long")
    alerts = spark.createDataFrame(
        [("A", "x", "red", at(8, 0), 0, 1), ("A", "x", "red", at(10, 5), 0, 2), ("A", "x", "red", at(12, 0), 0, 3),
         ("A", "x", "red", at(12, 0), 0, 3), ("A", "x", "green", at(13, 0), 0, 4), (None, "x", "red", at(12, 0), 0, 5),
         ("B", "x", "red", at(12, 0), 0, 6)],
        "station string, location string, type string, ts timestamp, partition int, offset long")
    totals = station.asof_running_totals(readings, alerts)
    assert rows(totals, "alert_offset", "n", "total") == [(1, 0, 0), (2, 2, 30), (3, 3, 29), (6, 0, 0)]
    totals.explain()
    # Readings are matched to the hours with alerts before any are sorted.
    assert "ShuffledHashJoin" in capsys.readouterr().out


def test_coldest_and_latest(decoded):
    r, a = decoded
    assert rows(station.coldest_red_alert(r, a), "key", "station", "temperature") == [
        ("1", "WS3", 32.0)]
    assert rows(station.latest_alert_temperature(r, a), "location", "temperature") == [
        ("Coimbra", 33.8), ("Guarda", 32.0), ("Lisboa", 23.0)]


def test_averages(decoded):
    r, _ = decoded
    assert rows(station.truncated_avg_per_station(r), "station", "n", "total", "average") == [
        ("WS1", 4, 238, 59.5), ("WS2", 1, 104, 104.0), ("WS3", 2, 46, 23.0), ("WS4", 1, 23, 23.0)]
    exact = dict(rows(station.exact_avg_per_station(r), "station", "average"))
    assert exact["WS1"] == pytest.approx(59.9)


def test_hourly(decoded):
    r, a = decoded
    q11 = rows(station.red_alert_hourly_avg(r, a), "station", "window_start", "average")
    assert [(s, w.hour, v) for s, w, v in q11] == [
        ("WS1", 10, 50.66666793823242), ("WS1", 12, 50.66666793823242)]
    v08 = rows(station.hourly_max_alert_location(r, a), "location", "window_start",
               "max_temperature")
    assert [(l, w.hour, v) for l, w, v in v08] == [
        ("Coimbra", 10, 33.8), ("Guarda", 11, 32.0), ("Lisboa", 10, 104.0), ("Lisboa", 11, 23.0)]
    assert rows(station.min_per_station_red_zone(r, a), "station", "min_temperature") == [
        ("WS1", 50.0), ("WS2", 104.0), ("WS3", 32.0), ("WS4", 23.0)]
    v11 = rows(station.hourly_avg_red_station(r, a), "station", "window_start", "average")
    assert len(v11) == 1 and v11[0][0] == "WS1" and v11[0][2] == pytest.approx(51.2)


def test_alerts_before_first_reading(decoded):
    r, a = decoded
    assert rows(station.alerts_before_first_reading(r, a), "offset") == [(8,)]


def test_argmin_tie_goes_to_later_reading(spark):
    r, a = frames(spark, *golden_rows({1, 4}))
    # Made-up readings with equal temperatures, the last one by another station.
    tie = r.sparkSession.createDataFrame(
        [("wx.station-readings", "WS1", '{"location":"X","temperature":14.0}', at(10, 5), 0, 20),
         ("wx.station-readings", "WS1", '{"location":"Y","temperature":14.0}', at(10, 6), 0, 21),
         ("wx.station-readings", "WS2", '{"location":"Y","temperature":14.0}', at(10, 7), 0, 22)],
        r.schema)
    alert2 = a.sparkSession.createDataFrame(
        [("wx.station-alerts", "WS2", '{"location":"Y","type":"red"}', at(10, 8), 0, 30)], a.schema)
    readings = decode.readings(r.unionByName(tie))
    alerts = decode.alerts(a.unionByName(alert2))
    assert rows(station.coldest_red_alert(readings, alerts), "station", "temperature") == [
        ("WS2", 14.0)]


def test_equal_times_count_the_reading(spark):
    r, a = frames(spark, *golden_rows({4}))
    # A made-up reading at exactly the alert's instant.
    same = r.sparkSession.createDataFrame(
        [("wx.station-readings", "WS1", '{"location":"L","temperature":70.5}', at(10, 20), 0, 99)],
        r.schema)
    out = station.asof_running_avg(decode.readings(same), decode.alerts(a))
    assert rows(out, "n", "total") == [(1, 70)]


def test_no_red_alerts_gives_no_rows(spark):
    r, a = frames(spark, *golden_rows({1, 2, 7}))
    readings, alerts = decode.readings(r), decode.alerts(a)
    assert station.coldest_red_alert(readings, alerts).count() == 0
    assert station.red_alert_hourly_avg(readings, alerts).count() == 0


def test_replayed_rows_count_once_and_resends_twice(spark):
    r, a = frames(spark, *golden_rows({1, 3}))
    copy = r.where(F.col("offset") == 1)
    resend = copy.withColumn("offset", F.lit(50).cast("long"))
    readings = decode.readings(r.unionByName(copy).unionByName(resend))
    assert rows(station.readings_per_station(readings), "station", "n") == [("WS1", 2), ("WS2", 1)]
