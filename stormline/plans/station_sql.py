"""Reference SQL for the station analytics in ``station.py``.

Each constant states one query's result over the raw record tables for an
in-process SQL engine (DuckDB), registered as views under the table names.
Band existence is written with EXISTS and as-of totals with inequality
joins, not with the windows the Spark plans use.
"""

from stormline.plans.reference_sql import DAY_OF_TS, DECODED_CTES, HOUR_OF_TS

_W = DECODED_CTES

READINGS_PER_STATION_SQL = _W + """
select station, count(*) as n from readings where station is not null group by station"""

READINGS_PER_LOCATION_SQL = _W + """
select location, count(*) as n from readings where station is not null group by location"""

MAX_PER_STATION_SQL = _W + """
select station, max(temperature) as max_temperature from readings
where station is not null group by station"""

MIN_PER_STATION_SQL = _W + """
select station, min(temperature) as min_temperature from readings
where station is not null group by station"""

MAX_PER_LOCATION_SQL = _W + """
select location, max(temperature) as max_temperature from readings group by location"""

MIN_PER_LOCATION_SQL = _W + """
select location, min(temperature) as min_temperature from readings group by location"""

ALERTS_PER_STATION_SQL = _W + """
select station, count(*) as n from alerts where station is not null group by station"""

ALERTS_PER_TYPE_SQL = _W + """
select type, count(*) as n from alerts where station is not null group by type"""

TRUNCATED_AVG_PER_STATION_SQL = _W + """
select station, count(*) as n, cast(sum(floor(temperature)) as bigint) as total,
       cast(sum(floor(temperature)) as double) / count(*) as average
from readings where station is not null group by station"""

EXACT_AVG_PER_STATION_SQL = _W + """
select station, count(*) as n, avg(temperature) as average
from readings where station is not null group by station"""

INTERVAL_JOIN_STATION_SQL = _W + """
select a."partition" as alert_partition, a."offset" as alert_offset,
       r."partition" as reading_partition, r."offset" as reading_offset,
       r.station, r.temperature, a.ts as alert_ts, r.ts as reading_ts,
       greatest(a.ts, r.ts) as pair_ts
from alerts a join readings r
  on a.station = r.station
 and r.ts between a.ts - interval 60 minute and a.ts + interval 60 minute
where a.type = 'red'"""

INTERVAL_JOIN_LOCATION_SQL = _W + """
select a."partition" as alert_partition, a."offset" as alert_offset,
       r."partition" as reading_partition, r."offset" as reading_offset,
       r.location, a.type, a.station as alert_station, r.station as reading_station,
       r.temperature, a.ts as alert_ts, r.ts as reading_ts
from alerts a join readings r
  on a.location = r.location
 and r.ts between a.ts - interval 60 minute and a.ts + interval 60 minute"""

_NEAR_RED_OWN_STATION = """
near as (
  select * from readings r where r.station is not null and exists (
    select 1 from alerts a where a.type = 'red' and a.station = r.station
      and r.ts between a.ts - interval 60 minute and a.ts + interval 60 minute))"""

COLDEST_RED_ALERT_SQL = _W + "," + _NEAR_RED_OWN_STATION + """
select '1' as key, station, temperature from near
order by temperature asc, ts desc, "partition" desc, "offset" desc limit 1"""

_NEAR_ANY_ALERT = """
near as (
  select * from readings r where exists (
    select 1 from alerts a where a.location = r.location
      and r.ts between a.ts - interval 60 minute and a.ts + interval 60 minute))"""

LATEST_ALERT_TEMPERATURE_SQL = _W + "," + _NEAR_ANY_ALERT + """
select location, arg_max(temperature, (ts, "partition", "offset")) as temperature
from near group by location"""

HOURLY_MAX_ALERT_LOCATION_SQL = _W + "," + _NEAR_ANY_ALERT + f"""
select location, {HOUR_OF_TS} as window_start, max(temperature) as max_temperature
from near group by all"""

_NEAR_RED_LOCATION = """
near as (
  select * from readings r where exists (
    select 1 from alerts a where a.type = 'red' and a.location = r.location
      and r.ts between a.ts - interval 60 minute and a.ts + interval 60 minute))"""

MIN_PER_STATION_RED_ZONE_SQL = _W + "," + _NEAR_RED_LOCATION + """
select station, min(temperature) as min_temperature from near
where station is not null group by station"""

RED_ZONE_READINGS_SQL = _W + "," + _NEAR_RED_LOCATION + """
select "partition", "offset", station, location, temperature, ts from near"""

ALERT_CONTEXT_STATS_SQL = _W + """
select a."partition", a."offset", a.station, a.type, a.ts,
       count(r.temperature) as n, min(r.temperature) as min_temperature,
       max(r.temperature) as max_temperature, avg(r.temperature) as avg_temperature
from alerts a left join readings r
  on r.station = a.station
 and r.ts between a.ts - interval 60 minute and a.ts + interval 60 minute
where a.station is not null
group by a."partition", a."offset", a.station, a.type, a.ts"""

_ASOF = """
asof_totals as (
  select a."partition" as alert_partition, a."offset" as alert_offset, a.station, a.ts,
         count(*) as n, cast(sum(floor(r.temperature)) as bigint) as total
  from alerts a join readings r on r.station = a.station and r.ts <= a.ts
  where a.type = 'red' and a.station is not null
  group by all)"""

ASOF_RUNNING_AVG_SQL = _W + "," + _ASOF + """
select alert_partition, alert_offset, station, ts, n, total,
       cast(cast(total as float) / cast(n as float) as double) as average
from asof_totals"""

RED_ALERT_HOURLY_AVG_SQL = _W + "," + _ASOF + f"""
select station, {HOUR_OF_TS} as window_start,
       arg_max(cast(cast(total as float) / cast(n as float) as double),
               (ts, alert_partition, alert_offset)) as average,
       'red' as type
from asof_totals group by all"""

ALERTS_BEFORE_FIRST_READING_SQL = _W + """
select a."partition", a."offset", a.station, a.ts from alerts a
where a.type = 'red' and a.station is not null and not exists (
  select 1 from readings r where r.station = a.station and r.ts <= a.ts)"""

HOURLY_AVG_RED_STATION_SQL = _W + f"""
select r.station, {HOUR_OF_TS.replace('ts', 'r.ts')} as window_start,
       count(*) as n, avg(r.temperature) as average
from readings r
where r.station is not null and exists (
  select 1 from alerts a where a.type = 'red' and a.station = r.station
    and {HOUR_OF_TS.replace('ts', 'a.ts')} = {HOUR_OF_TS.replace('ts', 'r.ts')})
group by all"""

HOURLY_STATION_STATS_SQL = _W + f"""
select station, {HOUR_OF_TS} as window_start, count(*) as n,
       min(temperature) as min_temperature, max(temperature) as max_temperature,
       avg(temperature) as average
from readings where station is not null group by all"""

HOURLY_READINGS_PER_LOCATION_SQL = _W + f"""
select location, {HOUR_OF_TS} as window_start, count(*) as n,
       min(temperature) as min_temperature, max(temperature) as max_temperature
from readings group by all"""

HOURLY_ALERTS_PER_TYPE_SQL = _W + f"""
select type, {HOUR_OF_TS} as window_start, count(*) as n
from alerts where station is not null group by all"""

WINDOW_LATEST_PER_STATION_HOUR_SQL = _W + f"""
select station, window_start, l.temperature, l.location, l.ts, l."partition", l."offset"
from (select station, {HOUR_OF_TS} as window_start,
             arg_max(r, (ts, "partition", "offset")) as l
      from readings r where station is not null group by all)"""

LATEST_READING_PER_STATION_SQL = _W + """
select station, l.ts, l.location, l.temperature, l."partition", l."offset"
from (select station, arg_max(r, (ts, "partition", "offset")) as l
      from readings r where station is not null group by station)"""

CHANGELOG_READINGS_PER_STATION_SQL = _W + """
select r."partition", r."offset", r.station, r.ts, count(*) as n
from readings r join readings p on p.station = r.station
 and (p.ts, p."partition", p."offset") <= (r.ts, r."partition", r."offset")
where r.station is not null group by all"""

CHANGELOG_MAX_PER_STATION_SQL = _W + """
select r."partition", r."offset", r.station, r.ts, max(p.temperature) as max_temperature
from readings r join readings p on p.station = r.station
 and (p.ts, p."partition", p."offset") <= (r.ts, r."partition", r."offset")
where r.station is not null group by all"""

CHANGELOG_AVG_PER_STATION_SQL = _W + """
select r."partition", r."offset", r.station, r.ts, count(*) as n,
       cast(sum(floor(p.temperature)) as bigint) as total,
       cast(sum(floor(p.temperature)) as double) / count(*) as average
from readings r join readings p on p.station = r.station
 and (p.ts, p."partition", p."offset") <= (r.ts, r."partition", r."offset")
where r.station is not null group by all"""

STATION_DAILY_SUMMARY_SQL = _W + f"""
, rd as (
  select station, {DAY_OF_TS} as day, count(*) as n_readings,
         min(temperature) as min_temperature, max(temperature) as max_temperature,
         avg(temperature) as avg_temperature
  from readings where station is not null group by all),
ad as (
  select station, {DAY_OF_TS} as day, count(*) as n_alerts,
         count(*) filter (where type = 'red') as n_red_alerts
  from alerts where station is not null group by all)
select coalesce(rd.station, ad.station) as station, coalesce(rd.day, ad.day) as day,
       coalesce(n_readings, 0) as n_readings, min_temperature, max_temperature,
       avg_temperature, coalesce(n_alerts, 0) as n_alerts,
       coalesce(n_red_alerts, 0) as n_red_alerts
from rd full join ad on rd.station = ad.station and rd.day = ad.day"""

DECODE_READINGS_SQL = _W + """
select station, location, temperature, ts, "partition", "offset" from readings"""

DECODE_ALERTS_SQL = _W + """
select station, location, type, ts, "partition", "offset" from alerts"""
