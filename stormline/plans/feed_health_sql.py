"""Reference SQL for the reports in ``feed_health.py``, over the raw tables (DuckDB)."""

from stormline.plans.incidents_sql import SENSOR_FAULT_READINGS_SQL
from stormline.plans.records_sql import KEY_PAYLOAD_MISMATCH_SQL, LANDED_RECORDS_SQL, QUARANTINE_SQL, RESENT_RECORDS_SQL
from stormline.plans.reference_sql import DAY_OF_TS, DECODED_CTES

TOPIC_HEALTH_REPORT_SQL = f"""
with landed as ({LANDED_RECORDS_SQL}),
marked as (
  select topic, day, "timestamp" < max("timestamp") over (
           partition by topic, "partition" order by "offset" rows between unbounded preceding and 1 preceding) as late
  from landed),
listed as (
  select topic, day, 'record' as problem from landed
  union all select topic, day, 'late' from marked where late
  union all select topic, day, 'quarantined' from ({QUARANTINE_SQL}) join landed using (topic, "partition", "offset")
  union all select topic, day, 'resent' from ({RESENT_RECORDS_SQL}) join landed using (topic, "partition", "offset")
  union all select topic, day, 'mismatch' from ({KEY_PAYLOAD_MISMATCH_SQL}) join landed using (topic, "partition", "offset")
  union all select 'wx.station-readings', {DAY_OF_TS}, 'fault' from ({SENSOR_FAULT_READINGS_SQL})),
days as (
  select topic, unnest(generate_series(min(day)::timestamp, max(day)::timestamp, interval 1 day))::date as day
  from landed group by topic)
select topic, day, count(*) filter (where problem = 'record') as n_records,
       count(*) filter (where problem = 'quarantined') as n_quarantined,
       count(*) filter (where problem = 'resent') as n_resent,
       count(*) filter (where problem = 'late') as n_late,
       count(*) filter (where problem = 'mismatch') as n_key_mismatch,
       count(*) filter (where problem = 'fault') as n_faults
from days left join listed using (topic, day) group by topic, day"""

GRACE_PERIOD_LOSSES_SQL = DECODED_CTES + """
, decoded as (
  select 'wx.station-readings' as topic, station, ts, "partition", "offset" from readings
  union all select 'wx.station-alerts', station, ts, "partition", "offset" from alerts),
timed as (
  select topic, station, epoch_us(ts) // 3600000000 as hour,
         epoch_us(max(ts) over (partition by topic, "partition" order by "offset")) as seen
  from decoded),
judged as (
  select topic, grace_minutes, station, hour,
         (hour + 1) * 3600000000 + grace_minutes::bigint * 60000000 <= seen as lost
  from timed cross join (select unnest([0, 5, 15, 60, 360]) as grace_minutes))
select topic, grace_minutes, count(*) as n, count(*) filter (where lost) as n_lost,
       count(distinct (station, hour)) filter (where station is not null) as n_hours,
       count(distinct (station, hour)) filter (where station is not null and lost) as n_hours_short
from judged group by topic, grace_minutes"""
