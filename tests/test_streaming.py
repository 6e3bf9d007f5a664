"""Streams over files equal the batch results, across batches, restarts and late rows."""

import datetime as dt
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from fixtures import at, frames, golden_rows
from stormline.plans import station
from stormline.operators import decode
from stormline.sources.records import stream_records
from stormline.streaming import aggregates
from stormline.streaming.incremental import (
    ENVELOPE_SCHEMA,
    JobFolders,
    start_weather_job,
)
from stormline.streaming.jobs import stream_readings_per_station
from stormline.streaming.upsert import read_version
from stormline.streaming.sinks import batch_folders, read_batches, read_latest, run_until_caught_up
from stormline.plans import envelope


def _write(frame, folder):
    frame.coalesce(1).write.mode("append").parquet(folder)


def _sorted(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_counts_per_batch_and_after_restart(spark, scratch):
    readings, _ = golden_rows()
    r, _ = frames(spark, readings, [])
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    schema = None
    for seqs in ((1, 2, 3), (5, 9), (10, 11, 13)):
        _write(r.where(F.col("offset").isin(*seqs)), inbox)
        counts = aggregates.readings_per_station(stream_records(spark, inbox, 1))
        schema = counts.schema
        run_until_caught_up(counts.writeStream.outputMode("update")
                            .foreachBatch(batch_folders(out)), ckpt)
    published = read_batches(spark, out, schema)
    per_batch = {}
    for row in published.collect():
        per_batch.setdefault(row["batch_id"], set()).add((row["station"], row["n"]))
    assert [per_batch[b] for b in sorted(per_batch)] == [
        {("WS1", 2), ("WS2", 1)}, {("WS1", 3), ("WS4", 1)}, {("WS1", 4), ("WS3", 2)}]
    final = read_latest(spark, out, schema, ["station"])
    assert _sorted(final, "station", "n") == [("WS1", 4), ("WS2", 1), ("WS3", 2), ("WS4", 1)]


def test_replayed_file_counts_once(spark, scratch):
    readings, _ = golden_rows({1, 2})
    r, _ = frames(spark, readings, [])
    inbox = f"{scratch}/in"
    _write(r, inbox)
    _write(r, inbox)
    counts = aggregates.readings_per_station(stream_records(spark, inbox, 1))
    run_until_caught_up(counts.writeStream.outputMode("update")
                        .foreachBatch(batch_folders(f"{scratch}/out")), f"{scratch}/ckpt")
    final = read_latest(spark, f"{scratch}/out", counts.schema, ["station"])
    assert _sorted(final, "station", "n") == [("WS1", 2)]


def test_continuous_job_equals_batch_despite_late_records(spark, scratch):
    readings, alerts = golden_rows()
    r, a = frames(spark, readings, alerts)
    folders = JobFolders(f"{scratch}/job")
    # Arrival out of event-time order: the earliest readings arrive last.
    batches = [(r.where(F.col("offset") >= 9), a.where(F.col("offset") >= 8)),
               (r.where(F.col("offset") == 5), a.where(F.col("offset") < 8)),
               (r.where(F.col("offset") <= 3), None)]
    for new_r, new_a in batches:
        _write(new_r, f"{scratch}/r")
        if new_a is not None:
            _write(new_a, f"{scratch}/a")
        start_weather_job(stream_records(spark, f"{scratch}/r", 1),
                          stream_records(spark, f"{scratch}/a", 1), folders,
                          publish=lambda updates: envelope.topic_records(updates, "wx.results")
                          .write.mode("append").parquet(f"{scratch}/topic")).awaitTermination()
    final = read_latest(spark, folders.results, ENVELOPE_SCHEMA, ["query", "key", "window_start"])
    sent = spark.read.parquet(f"{scratch}/topic")
    assert _sorted(envelope.topic_records(final, "wx.results").exceptAll(sent), "key") == []
    assert sent.count() == spark.read.parquet(folders.results).count()
    expected = envelope.results_envelope(decode.decode_readings(r), decode.decode_alerts(a))
    assert _sorted(final, "query", "key", "window_start", "value") == \
        _sorted(expected, "query", "key", "window_start", "value")
    q11 = _sorted(final.where(F.col("query") == "q11_red_alert_hourly_avg"), "key", "value")
    assert q11 == [("WS1", '{"average":50.66666793823242,"type":"red"}')] * 2


def test_late_reading_updates_earlier_alert(spark):
    readings, alerts = golden_rows({4})
    r, a = frames(spark, readings, alerts)
    late = spark.createDataFrame(
        [("wx.station-readings", "WS1", '{"location":"L","temperature":40.0}', at(10, 15), 0, 100)],
        r.schema)
    out = station.asof_running_avg(decode.readings(late), decode.alerts(a))
    assert _sorted(out, "n", "total") == [(1, 40)]
    assert at(10, 15) < at(10, 20) and isinstance(at(10, 15), dt.datetime)


def test_snapshot_batch_replay_changes_nothing(spark, scratch):
    from stormline.streaming.incremental import SNAPSHOT_SCHEMA, snapshot_batch, snapshot_columns

    readings, alerts = golden_rows()
    r, a = frames(spark, readings, alerts)
    merge = snapshot_batch(f"{scratch}/snapshot")
    first = r.where(F.col("offset") <= 5).unionByName(a.where(F.col("offset") <= 5))
    second = r.where(F.col("offset") > 5).unionByName(a.where(F.col("offset") > 5))
    merge(first, 0)
    merge(second, 1)
    once = _sorted(snapshot_columns(read_version(spark, f"{scratch}/snapshot", SNAPSHOT_SCHEMA)),
                   "station", "last_temperature", "last_alert_type", "n_readings", "n_alerts")
    merge(second, 1)
    again = _sorted(snapshot_columns(read_version(spark, f"{scratch}/snapshot", SNAPSHOT_SCHEMA)),
                    "station", "last_temperature", "last_alert_type", "n_readings", "n_alerts")
    assert once == again == [("WS1", 86.0, "red", 4, 3), ("WS2", 104.0, "green", 1, 1),
                             ("WS3", 14.0, "red", 2, 1), ("WS4", 23.0, None, 1, 0)]


def _arriving(spark, folder, times, first=0):
    """Made-up readings of one station and location, one file each, in order of arrival."""
    for number, (hour, minute) in enumerate(times, first):
        _write(spark.createDataFrame(
            [("wx.station-readings", "WS1", '{"location": "Lisboa", "temperature": %d}' % number,
              at(hour, minute), 0, number)], decode_schema()), folder)


def decode_schema():
    from stormline.sources.records import ENVELOPE_SCHEMA as records_schema
    return records_schema


def test_a_single_file_of_any_store_is_streamed(spark, scratch):
    readings, _ = golden_rows()
    r, _ = frames(spark, readings, [])
    r.coalesce(1).write.parquet(f"{scratch}/written")
    part = next(Path(scratch, "written").glob("part-*.parquet"))
    Path(scratch, "tables").mkdir()
    shutil.copy(part, Path(scratch, "tables", "reading_records.parquet"))
    for tables_dir in (f"{scratch}/tables", f"file://{scratch}/tables"):
        counts = stream_readings_per_station(spark, tables_dir)
        assert _sorted(counts, "station", "n") == [("WS1", 4), ("WS2", 1), ("WS3", 2), ("WS4", 1)]
