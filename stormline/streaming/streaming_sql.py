"""Reference SQL for the final rows of the streaming jobs in ``jobs.py``.

A stream's final rows must equal the batch result over the same records,
so most of these restate a batch query; the stacked and joined forms are
written out here.
"""

from stormline.plans.reference_sql import DECODED_CTES, HOUR_OF_TS
from stormline.plans.station_sql import (
    COLDEST_RED_ALERT_SQL,
    INTERVAL_JOIN_STATION_SQL,
    LATEST_ALERT_TEMPERATURE_SQL,
    READINGS_PER_STATION_SQL,
    RED_ALERT_HOURLY_AVG_SQL,
    TRUNCATED_AVG_PER_STATION_SQL,
)

STREAM_READINGS_PER_STATION_SQL = READINGS_PER_STATION_SQL
RESTARTED_READINGS_PER_STATION_SQL = READINGS_PER_STATION_SQL
STREAM_AVG_PER_STATION_SQL = TRUNCATED_AVG_PER_STATION_SQL
STREAM_INTERVAL_JOIN_STATION_SQL = INTERVAL_JOIN_STATION_SQL
STREAM_COLDEST_RED_ALERT_SQL = COLDEST_RED_ALERT_SQL
STREAM_LATEST_ALERT_TEMPERATURE_SQL = LATEST_ALERT_TEMPERATURE_SQL
STREAM_RED_ALERT_HOURLY_AVG_SQL = RED_ALERT_HOURLY_AVG_SQL

STREAM_EXTREMES_PER_LOCATION_SQL = DECODED_CTES + """
select location, min(temperature) as min_temperature, max(temperature) as max_temperature
from readings group by location"""

STREAM_ALERTS_PER_STATION_AND_TYPE_SQL = DECODED_CTES + """
select 'station' as dimension, station as value, count(*) as n
from alerts where station is not null group by station
union all
select 'type' as dimension, type as value, count(*) as n
from alerts where station is not null group by type"""

STATION_SNAPSHOT_SQL = DECODED_CTES + """
, lr as (
  select station, arg_max(r, (ts, "partition", "offset")) as l, count(*) as n_readings
  from readings r where station is not null group by station),
la as (
  select station, arg_max(a, (ts, "partition", "offset")) as l, count(*) as n_alerts
  from alerts a where station is not null group by station)
select coalesce(lr.station, la.station) as station, lr.l.ts as last_reading_ts,
       lr.l.temperature as last_temperature, lr.l.location as last_location,
       la.l.ts as last_alert_ts, la.l.type as last_alert_type,
       coalesce(n_readings, 0) as n_readings, coalesce(n_alerts, 0) as n_alerts
from lr full join la on lr.station = la.station"""

# Each row with the newest time that its partition had carried when the row arrived.
_CLOCKED = DECODED_CTES + """
, clocked_readings as (
  select *, max(ts) over (partition by "partition" order by "offset") as clock from readings),
clocked_alerts as (
  select *, max(ts) over (partition by "partition" order by "offset") as clock from alerts)"""

_HOUR_OPEN = "epoch_us(clock) < (epoch_us(ts) // 3600000000 + 1) * 3600000000"

HOURLY_COUNT_LATE_DROP_SQL = _CLOCKED + f"""
select station, {HOUR_OF_TS} as window_start, count(*) as n
from clocked_readings where station is not null and {_HOUR_OPEN} group by all"""

STREAM_HOURLY_MAX_ALERT_LOCATION_SQL = _CLOCKED + f"""
, r as (select * from clocked_readings where {_HOUR_OPEN}),
a as (select * from clocked_alerts where {_HOUR_OPEN}),
reached as (
  select min(clock) as reached from (
    select max(ts) as clock from readings group by "partition"
    union all select max(ts) from alerts group by "partition")),
near as (
  select * from r where exists (
    select 1 from a where a.location = r.location
      and r.ts between a.ts - interval 60 minute and a.ts + interval 60 minute))
select location, {HOUR_OF_TS} as window_start, max(temperature) as max_temperature
from near cross join reached
where (epoch_us(ts) // 3600000000 + 2) * 3600000000 <= epoch_us(reached) group by all"""

STREAM_JOIN_STATE_EXPIRY_SQL = _CLOCKED + """
select a."partition" as alert_partition, a."offset" as alert_offset,
       r."partition" as reading_partition, r."offset" as reading_offset,
       r.station, r.temperature, a.ts as alert_ts, r.ts as reading_ts, greatest(a.ts, r.ts) as pair_ts
from clocked_alerts a join clocked_readings r
  on a.station = r.station and r.ts between a.ts - interval 60 minute and a.ts + interval 60 minute
where a.type = 'red' and a.clock <= a.ts + interval 60 minute and r.clock <= r.ts + interval 60 minute"""
