"""Decoding odd payloads: each record is decoded or quarantined, never both."""

from pyspark.sql import functions as F

from fixtures import at
from stormline.operators import decode
from stormline.sources.records import ENVELOPE_SCHEMA

T = "wx.station-readings"
A = "wx.station-alerts"

# Made-up payloads covering the shapes a producer can send.
READING_CASES = [
    ('{\n  "location": "Lisboa",\n  "weatherStation": "WS1",\n  "temperature": 50.0\n}', 50.0, "Lisboa"),
    ('{"location": "Lisboa", "temperature": "50.5"}', 50.5, "Lisboa"),
    ('{"location": 7, "temperature": 68}', 68.0, "7"),
    ('{"location": "Lisboa", "temperature": -99.9}', -99.9, "Lisboa"),
    ('{"location": "Lisboa", "temperature": 8.599999999999998}', 8.599999999999998, "Lisboa"),
    ('{"location": "Lisboa", "temperature": null}', None, None),
    ('{"location": "Lisboa"}', None, None),
    ('{"temperature": 50.0}', None, None),
    ('{"location": null, "temperature": 50.0}', None, None),
    ('{"location": "Lisboa", "temperature": "warm"}', None, None),
    ('{"location": "Lisboa", "temperature": true}', None, None),
    ("{'location': 'Lisboa', 'temperature': 5}", None, None),
    ('{"location": "Lisboa", "temperature": 5} {"x": 1}', None, None),
    ('{"location": "Lisboa", "temperature": 5}, {"location": "Lisboa", "temperature": 6}', None, None),
    ('{"location": "Lisboa", "temperature": 5} junk}', None, None),
    ('{"location": "Lisboa", "temperature": 5}}', None, None),
    ('{"location": "Lisboa", "temperature": 5}] {"x": 1}', None, None),
    ('{"location": "Lisboa", "temperature": 5}] junk }', None, None),
    ('{"location": "Lisboa", "temperature": 5}, null] junk }', None, None),
    ('{"location": "a ] b", "temperature": 5, "note": [1, {"x": []}]}', 5.0, "a ] b"),
    ('{"location": 1.50, "temperature": 1e1}', 10.0, "1.50"),
    ('{"note": "\\"location\\": 3, }", "x": {"location": 4}, "temperature": 5, "location" : -1e2}', 5.0, "-1e2"),
    ('{"location": "1.50", "temperature": "1.50"}', 1.5, "1.50"),
    ('{"location": 123456789012345678901234567890, "temperature": 5}', 5.0, "123456789012345678901234567890"),
    ('{oops', None, None),
    ('[]', None, None),
    ('null', None, None),
    ('', None, None),
    (None, None, None),
    ('{"location": "Lisboa", "temperature": ', None, None),
]


def test_readings_decode_or_quarantine(spark):
    rows = [(T, "WS1", v, at(10, i), 0, i) for i, (v, _, _) in enumerate(READING_CASES)]
    records = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    decoded = {r["offset"]: r for r in decode.decode_readings(records).collect()}
    rejected = {r["offset"]: r["reason"] for r in
                decode.quarantine(records, records.limit(0)).collect()}
    for i, (_, temperature, location) in enumerate(READING_CASES):
        if temperature is None:
            assert i not in decoded and rejected.get(i), i
        else:
            assert i not in rejected, i
            assert decoded[i]["temperature"] == temperature
            assert decoded[i]["location"] == location
    assert len(decoded) + len(rejected) == len(READING_CASES)


def test_alert_type_and_key_kept_exactly(spark):
    rows = [(A, "ws1 ", '{"location": "Viseu", "type": "RED"}', at(10, 0), 0, 1),
            (A, None, '{"location": "Viseu", "type": "red "}', at(10, 1), 0, 2),
            (A, "WS1", '{"location": "Viseu"}', at(10, 2), 0, 3)]
    records = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    out = sorted((r["offset"], r["station"], r["type"]) for r in
                 decode.decode_alerts(records).collect())
    assert out == [(1, "ws1 ", "RED"), (2, None, "red ")]


def test_replayed_copies_decode_once(spark):
    row = (T, "WS1", '{"location": "L", "temperature": 1.5}', at(10, 0), 0, 1)
    records = spark.createDataFrame([row, row], ENVELOPE_SCHEMA)
    assert decode.decode_readings(records).count() == 1


def test_payload_station_is_reported(spark):
    rows = [(T, "WS1", '{"location": "L", "weatherStation": "WS2", "temperature": 1.0}',
             at(10, 0), 0, 1)]
    records = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = decode.classify_readings(records).where(F.col("reason").isNull()) \
        .select("station", "payload_station").collect()
    assert [tuple(r) for r in got] == [("WS1", "WS2")]
