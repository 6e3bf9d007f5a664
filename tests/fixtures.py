"""Small record tables built by the tests: the golden fixture and odd payloads.

All rows are made up for the tests. Times are on 2024-01-01 UTC.
"""

from __future__ import annotations

import datetime as dt
import json

from stormline.sources.records import ALERTS_TOPIC, ENVELOPE_SCHEMA, READINGS_TOPIC

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hh: int, mm: int, ss: int = 0, ms: int = 0) -> dt.datetime:
    return DAY + dt.timedelta(hours=hh, minutes=mm, seconds=ss, milliseconds=ms)


# (seq, time, stream, station, location, value): readings carry a temperature,
# alerts a type. Each edge case (ties, band limits, windows) shows in a different output.
GOLDEN = [
    (1, at(10, 0), "reading", "WS1", "Lisboa", 50.0),
    (2, at(10, 10), "reading", "WS1", "Coimbra", 33.8),
    (3, at(10, 15), "reading", "WS2", "Lisboa", 104.0),
    (4, at(10, 20), "alert", "WS1", "Lisboa", "red"),
    (5, at(10, 30), "reading", "WS1", "Lisboa", 69.8),
    (6, at(10, 40), "alert", "WS1", "Viseu", "red"),
    (7, at(10, 45), "alert", "WS2", "Coimbra", "green"),
    (8, at(10, 50), "alert", "WS3", "Guarda", "red"),
    (9, at(11, 0), "reading", "WS4", "Lisboa", 23.0),
    (10, at(11, 50), "reading", "WS3", "Guarda", 32.0),
    (11, at(11, 50, 0, 1), "reading", "WS3", "Guarda", 14.0),
    (12, at(12, 0), "alert", "WS1", "Leiria", "red"),
    (13, at(14, 0), "reading", "WS1", "Lisboa", 86.0),
]


def golden_rows(seqs=None):
    """Envelope rows (readings, alerts) of the golden events, pretty-printed like the producer."""
    readings, alerts = [], []
    for seq, ts, stream, station, location, value in GOLDEN:
        if seqs is not None and seq not in seqs:
            continue
        if stream == "reading":
            payload = {"location": location, "weatherStation": station, "temperature": value}
            readings.append((READINGS_TOPIC, station, json.dumps(payload, indent=2), ts, 0, seq))
        else:
            payload = {"location": location, "type": value, "weatherStation": station}
            alerts.append((ALERTS_TOPIC, station, json.dumps(payload, indent=2), ts, 0, seq))
    return readings, alerts


def frames(spark, readings, alerts):
    return (spark.createDataFrame(readings, ENVELOPE_SCHEMA),
            spark.createDataFrame(alerts, ENVELOPE_SCHEMA))


def write_tables(spark, folder, readings, alerts):
    """Write the two record tables as ``<folder>/<name>.parquet`` like the stored tables."""
    r, a = frames(spark, readings, alerts)
    r.coalesce(1).write.mode("overwrite").parquet(f"{folder}/reading_records.parquet")
    a.coalesce(1).write.mode("overwrite").parquet(f"{folder}/alert_records.parquet")
    return folder
