"""The thirteen published outputs as one keyed results envelope, and their log lines.

``published_outputs`` computes the thirteen outputs from decoded readings and
alerts that already hold one row per record (for example a staged decoded
table): outputs grouped by station share one aggregate, and outputs grouped
by location share another, so the records are scanned and shuffled once per
key rather than once per output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stormline.functions.arithmetic import floor_to_long
from stormline.functions.payload import encode_json
from stormline.plans import station

ENVELOPE_COLUMNS = ("query", "key", "window_start", "value")

# Names of the thirteen published outputs, in publishing order.
OUTPUTS = (
    "q01_readings_per_station", "q02_readings_per_location", "q03_max_per_station",
    "q03_min_per_station", "q04_max_per_location", "q04_min_per_location",
    "q05_alerts_per_station", "q06_alerts_per_type", "q07_coldest_red_alert",
    "q08_latest_alert_temperature", "q09_coldest_red_alert", "q10_avg_per_station",
    "q11_red_alert_hourly_avg",
)


def station_totals(readings: DataFrame) -> DataFrame:
    """Count, extremes and truncated total of each station's readings."""
    return readings.where(F.col("station").isNotNull()).groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.sum(floor_to_long(F.col("temperature"))).alias("total"))


def location_totals(readings: DataFrame) -> DataFrame:
    """Keyed readings and extremes of each location."""
    return readings.groupBy("location").agg(
        F.count(F.when(F.col("station").isNotNull(), F.lit(1))).alias("n"),
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"))


def published_outputs(readings: DataFrame, alerts: DataFrame) -> dict[str, DataFrame]:
    """The thirteen outputs, from decoded frames with one row per record."""
    by_station, by_location = station_totals(readings), location_totals(readings)
    coldest = station.coldest_red_alert(readings, alerts)
    return {
        "q01_readings_per_station": by_station.select("station", "n"),
        "q02_readings_per_location": by_location.where(F.col("n") > 0).select("location", "n"),
        "q03_max_per_station": by_station.select("station", "max_temperature"),
        "q03_min_per_station": by_station.select("station", "min_temperature"),
        "q04_max_per_location": by_location.select("location", "max_temperature"),
        "q04_min_per_location": by_location.select("location", "min_temperature"),
        "q05_alerts_per_station": station.alerts_per_station(alerts),
        "q06_alerts_per_type": station.alerts_per_type(alerts),
        "q07_coldest_red_alert": coldest,
        "q08_latest_alert_temperature": station.latest_alert_temperature(readings, alerts),
        "q09_coldest_red_alert": coldest,
        "q10_avg_per_station": by_station.select(
            "station", "n", "total", (F.col("total") / F.col("n")).alias("average")),
        "q11_red_alert_hourly_avg": station.red_alert_hourly_avg(readings, alerts),
    }


# Key column of each output; the remaining columns go into the JSON value.
OUTPUT_KEYS = {
    "q01_readings_per_station": "station", "q02_readings_per_location": "location",
    "q03_max_per_station": "station", "q03_min_per_station": "station",
    "q04_max_per_location": "location", "q04_min_per_location": "location",
    "q05_alerts_per_station": "station", "q06_alerts_per_type": "type",
    "q07_coldest_red_alert": "key", "q08_latest_alert_temperature": "location",
    "q09_coldest_red_alert": "key", "q10_avg_per_station": "station",
    "q11_red_alert_hourly_avg": "station",
}


def to_envelope(name: str, output: DataFrame) -> DataFrame:
    """One output as envelope rows: (query, key, window_start, JSON of the other columns)."""
    key = OUTPUT_KEYS[name]
    window = F.col("window_start") if "window_start" in output.columns \
        else F.lit(None).cast("timestamp")
    rest = [c for c in output.columns if c not in (key, "window_start")]
    return output.select(F.lit(name).alias("query"), F.col(key).cast("string").alias("key"),
                         window.alias("window_start"), encode_json(*rest).alias("value"))


def _unfolded(rows: DataFrame, outputs: dict[str, tuple[str, ...]]) -> DataFrame:
    """Envelope rows of several outputs that share ``rows``: one per output, from a single scan."""
    entries = [F.struct(F.lit(name).alias("query"), F.col(OUTPUT_KEYS[name]).cast("string").alias("key"),
                        F.lit(None).cast("timestamp").alias("window_start"),
                        encode_json(*columns).alias("value")) for name, columns in outputs.items()]
    return rows.select(F.inline(F.array(*entries)))


def results_envelope(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """All thirteen outputs stacked in the results envelope; shared aggregates are computed once."""
    by_station, by_location = station_totals(readings), location_totals(readings)
    out = _unfolded(by_station.withColumn("average", F.col("total") / F.col("n")), {
        "q01_readings_per_station": ("n",), "q03_max_per_station": ("max_temperature",),
        "q03_min_per_station": ("min_temperature",), "q10_avg_per_station": ("n", "total", "average")})
    located = _unfolded(by_location, {
        "q02_readings_per_location": ("n",), "q04_max_per_location": ("max_temperature",),
        "q04_min_per_location": ("min_temperature",)})
    # A location without keyed readings has extremes but no count.
    out = out.unionByName(located.where((F.col("query") != "q02_readings_per_location")
                                        | (F.get_json_object("value", "$.n") != "0")))
    # Shuffled as the hourly averages need them too, the readings are read and shuffled once for both.
    by_hour = station.by_station_hour(readings)
    out = out.unionByName(_unfolded(station.coldest_red_alert(by_hour, alerts), {
        "q07_coldest_red_alert": ("station", "temperature"),
        "q09_coldest_red_alert": ("station", "temperature")}))
    for name, frame in (("q05_alerts_per_station", station.alerts_per_station(alerts)),
                        ("q06_alerts_per_type", station.alerts_per_type(alerts)),
                        ("q08_latest_alert_temperature", station.latest_alert_temperature(readings, alerts)),
                        ("q11_red_alert_hourly_avg", station.red_alert_hourly_avg(readings, alerts))):
        out = out.unionByName(to_envelope(name, frame))
    return out


def topic_records(envelope: DataFrame, topic: str) -> DataFrame:
    """Envelope rows as records of one shared topic, keyed like their output.

    Keys of different outputs meet in the topic, so each value also holds its output's name and,
    for windowed outputs, the window's start in epoch milliseconds.
    """
    start = F.floor(F.unix_micros("window_start") / F.lit(1000)).alias("window_start")
    head = encode_json("query", start)
    joined = F.concat(F.substring(head, F.lit(1), F.length(head) - 1), F.lit(","), F.expr("substring(value, 2)"))
    return envelope.select("query", "window_start", F.lit(topic).alias("topic"), "key",
                           F.when(F.col("value") == "{}", head).otherwise(joined).alias("value"))


def _field(name: str, type_: str = "string"):
    return F.get_json_object(F.col("value"), f"$.{name}")


def log_line(query: F.Column | str = "query") -> F.Column:
    """A result update in the per-query wording of the result log.

    Counts read ``N. key: K value: V``, extremes ``N. Max ==== WS: K maximum: V``
    (``Min`` and ``minimum`` for minima, ``location`` for per-location ones), the
    coldest-reading outputs show their JSON value, the truncated average its
    count and sum, and the hourly average its JSON value.
    """
    q = F.col(query) if isinstance(query, str) else query
    k = F.coalesce(F.col("key"), F.lit("null"))

    def plain(n: str, field: str):
        return F.concat(F.lit(f"{n}. key: "), k, F.lit(" value: "), _field(field))

    def extreme(n: str, word: str, who: str, field: str, label: str):
        return F.concat(F.lit(f"{n}. {word} ==== {who}: "), k, F.lit(f" {label}: "), _field(field))

    coldest = F.to_json(F.struct(_field("temperature").cast("double").alias("temperature"),
                                 _field("station").alias("WS")))
    hourly = F.to_json(F.struct(_field("average").cast("double").alias("average"),
                                F.col("key").alias("WS"), _field("type").alias("type")))
    return (F.when(q == "q01_readings_per_station", plain("1", "n"))
            .when(q == "q02_readings_per_location", plain("2", "n"))
            .when(q == "q03_max_per_station", extreme("3", "Max", "WS", "max_temperature", "maximum"))
            .when(q == "q03_min_per_station", extreme("3", "Min", "WS", "min_temperature", "minimum"))
            .when(q == "q04_max_per_location",
                  extreme("4", "Max", "location", "max_temperature", "maximum"))
            .when(q == "q04_min_per_location",
                  extreme("4", "Min", "location", "min_temperature", "minimum"))
            .when(q == "q05_alerts_per_station", plain("5", "n"))
            .when(q == "q06_alerts_per_type", plain("6", "n"))
            .when(q == "q07_coldest_red_alert",
                  F.concat(F.lit("7. key: "), k, F.lit(" value: "), coldest))
            .when(q == "q08_latest_alert_temperature", plain("8", "temperature"))
            .when(q == "q09_coldest_red_alert",
                  F.concat(F.lit("9. key: "), k, F.lit(" value: "), coldest))
            .when(q == "q10_avg_per_station",
                  F.concat(F.lit("10. count: "), _field("n"), F.lit(" somatorio "), _field("total")))
            .when(q == "q11_red_alert_hourly_avg", F.concat(F.lit("11. "), hourly)))


def result_log_lines(envelope: DataFrame) -> DataFrame:
    """One log line per envelope row (result update)."""
    return envelope.select("query", "key", "window_start", log_line().alias("line"))
