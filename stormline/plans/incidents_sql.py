"""Reference SQL for ``incidents.py``: episodes by ``lag``, quartiles by row numbers, windows by joins."""

from stormline.plans.reference_sql import DECODED_CTES, HOUR_OF_TS

RED_ZONE_EPISODES_SQL = DECODED_CTES + """
, marked as (
  select location, ts,
         coalesce(ts - lag(ts) over (partition by location order by ts) > interval 120 minute, true) as opens
  from alerts where type = 'red'),
numbered as (
  select location, ts, sum(opens::int) over (partition by location order by ts) as episode from marked),
episodes as (
  select location, min(ts) - interval 60 minute as starts_at, max(ts) + interval 60 minute as ends_at,
         count(*) as n_alerts
  from numbered group by location, episode)
select e.location, starts_at, ends_at, n_alerts, count(r."offset") as n_readings,
       count(distinct r.station) as n_stations, min(r.temperature) as min_temperature,
       max(r.temperature) as max_temperature
from episodes e left join readings r on r.location = e.location and r.ts between starts_at and ends_at
group by e.location, starts_at, ends_at, n_alerts"""

SENSOR_FAULT_READINGS_SQL = DECODED_CTES + """
, ranked as (
  select station, temperature, row_number() over (partition by station order by temperature) as rank,
         count(*) over (partition by station) as total
  from readings where station is not null),
quartiles as (
  select station, min(temperature) filter (where rank = (total + 3) // 4) as q1,
         min(temperature) filter (where rank = (3 * total + 3) // 4) as q3
  from ranked group by station),
fences as (select station, q1 - 3 * (q3 - q1) as low, q3 + 3 * (q3 - q1) as high from quartiles)
select "partition", "offset", station, location, temperature, ts, low, high
from readings join fences using (station) where temperature < low or temperature > high"""

HOURLY_SERIES_FILLED_SQL = DECODED_CTES + f"""
, known as (
  select station, {HOUR_OF_TS} as hour, count(*) as n, avg(temperature) as average
  from readings where station is not null group by all),
span as (select station, min(hour) as first, max(hour) as last from known group by station),
hours as (select station, unnest(generate_series(first, last, interval 1 hour)) as hour from span)
select h.station, h.hour as window_start, coalesce(k.n, 0) as n,
       case when k.n is not null then k.average
            else b.average + (a.average - b.average) * (epoch(h.hour) - epoch(b.hour)) / (epoch(a.hour) - epoch(b.hour))
       end as average
from hours h
left join known k on k.station = h.station and k.hour = h.hour
asof join known b on b.station = h.station and b.hour <= h.hour
asof join known a on a.station = h.station and a.hour >= h.hour"""

ROLLING_RED_STATION_AVG_SQL = DECODED_CTES + """
, slots as (select unnest(range(6)) as back),
near as (
  select distinct station, epoch_us(ts) // 600000000 - back as slot
  from alerts, slots where type = 'red' and station is not null)
select r.station, to_timestamp(slot * 600) as window_start, count(*) as n, avg(temperature) as average
from readings r join near on near.station = r.station
 and epoch_us(r.ts) >= slot * 600000000 and epoch_us(r.ts) < slot * 600000000 + 3600000000
group by r.station, slot"""
