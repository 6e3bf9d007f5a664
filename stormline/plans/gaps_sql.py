"""Reference SQL for the gap and reset reports in ``gaps.py``, written with ``lag``."""

from stormline.plans.reference_sql import DECODED_CTES

STATION_REPORTING_GAPS_SQL = DECODED_CTES + """
, ordered as (
  select station, ts,
         lag(ts) over (partition by station order by ts, "partition", "offset") as prev_ts
  from readings where station is not null)
select station, prev_ts as silent_from, ts as silent_until,
       (epoch_us(ts) - epoch_us(prev_ts)) // 1000 as gap_ms
from ordered
where prev_ts is not null and (epoch_us(ts) - epoch_us(prev_ts)) // 1000 > 21600000"""

_COMMITS = """
with commits as (
  select distinct group_id, topic, "partition", committed_at, committed_offset
  from consumer_offsets),
ordered as (
  select *, lag(committed_at) over w as prev_at, lag(committed_offset) over w as prev_offset
  from commits
  window w as (partition by group_id, topic, "partition" order by committed_at, committed_offset))"""

CONSUMER_OFFSET_RESETS_SQL = _COMMITS + """
select group_id, topic, "partition", committed_at, committed_offset, prev_offset as previous_offset
from ordered where committed_offset < prev_offset"""

CONSUMER_COMMIT_GAPS_SQL = _COMMITS + """
select group_id, topic, "partition", prev_at as silent_from, committed_at as silent_until,
       (epoch_us(committed_at) - epoch_us(prev_at)) // 1000 as gap_ms
from ordered
where prev_at is not null and (epoch_us(committed_at) - epoch_us(prev_at)) // 1000 > 86400000"""
