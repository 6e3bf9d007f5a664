"""Decode once into stored tables that several outputs then read.

The raw payloads are the widest columns and JSON parsing the costliest step.
Writing the decoded rows, one per record, into the shared work folder cuts
the lineage there: every output computed afterwards scans narrow typed
columns instead of parsing JSON again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stormline.operators import decode


def stage_decoded(reading_records: DataFrame, alert_records: DataFrame,
                  path: str) -> tuple[DataFrame, DataFrame]:
    """Write decoded readings and alerts under ``path``; return the stored frames."""
    decode.decode_readings(reading_records).write.mode("overwrite").parquet(f"{path}/readings")
    decode.decode_alerts(alert_records).write.mode("overwrite").parquet(f"{path}/alerts")
    spark = reading_records.sparkSession
    return spark.read.parquet(f"{path}/readings"), spark.read.parquet(f"{path}/alerts")
