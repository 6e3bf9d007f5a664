"""Column expressions: payload decoding and encoding, time buckets, arithmetic."""

from stormline.functions.payload import (
    alert_payload,
    encode_json,
    is_single_object,
    json_number,
    parse_payload,
    reading_payload,
)
from stormline.functions.arithmetic import (
    celsius_to_fahrenheit,
    float32_average,
    floor_to_long,
    truncate_toward_zero,
)
from stormline.functions.timecols import (
    HOUR,
    bucket_of,
    epoch_micros,
    window_start,
)

__all__ = [
    "alert_payload", "encode_json", "is_single_object", "json_number", "parse_payload",
    "reading_payload", "celsius_to_fahrenheit", "float32_average", "floor_to_long",
    "truncate_toward_zero", "HOUR", "bucket_of", "epoch_micros", "window_start",
]
