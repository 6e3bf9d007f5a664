"""Reference SQL for the record-level jobs in ``records.py`` and the quarantine.

Written for an in-process SQL engine (DuckDB) over the raw tables registered
as views under their names.
"""

_RECORDS = """
with recs as (
  select distinct topic, "partition", "offset", key, value, "timestamp" from (
    select * from reading_records union all select * from alert_records))"""

LANDED_RECORDS_SQL = _RECORDS + """
select topic, "partition", "offset", key, value, "timestamp",
       (DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER)) as day
from recs"""

AUDIT_LINES_SQL = _RECORDS + """
select topic, "partition", "offset",
       '[' || case when topic = 'wx.station-readings' then 'readings' else 'alerts' end
       || '] key: ' || coalesce(key, 'null') || ' value: ' || coalesce(value, 'null') as line
from recs"""

RESENT_RECORDS_SQL = _RECORDS + """
select r.topic, r."partition", r."offset",
       min(o."partition") as original_partition,
       arg_min(o."offset", (o."partition", o."offset")) as original_offset
from recs r join recs o
  on o.topic = r.topic and o.key is not distinct from r.key
 and o.value is not distinct from r.value and o."timestamp" = r."timestamp"
 and (o."partition", o."offset") < (r."partition", r."offset")
group by r.topic, r."partition", r."offset" """

LATE_RECORDS_PER_PARTITION_SQL = _RECORDS + """
, marked as (
  select topic, "partition", "timestamp",
         max("timestamp") over (partition by topic, "partition" order by "offset"
                                rows between unbounded preceding and 1 preceding) as seen
  from recs)
select topic, "partition", count(*) as n,
       count(*) filter (where "timestamp" < seen) as n_late,
       coalesce(max((epoch_us(seen) - epoch_us("timestamp")) // 1000)
                filter (where "timestamp" < seen), 0) as max_lateness_ms
from marked group by topic, "partition" """

_POSITIONS = """
positions as (
  select group_id, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) as committed_offset,
         max(committed_at) as committed_at
  from consumer_offsets group by all)"""

CONSUMER_LAG_SQL = """
with """ + _POSITIONS + """,
ends as (
  select topic, "partition", max("offset") + 1 as end_offset from (
    select * from reading_records union all select * from alert_records) group by all)
select p.group_id, p.topic, p."partition", p.committed_offset, p.committed_at, e.end_offset,
       e.end_offset - p.committed_offset as lag
from positions p left join ends e on e.topic = p.topic and e."partition" = p."partition" """

RECORDS_AFTER_COMMIT_SQL = _RECORDS + "," + _POSITIONS + """
select r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
from recs r left join (select * from positions where group_id = 'wx-stream-app-3') p
  on p.topic = r.topic and p."partition" = r."partition"
where p.committed_offset is null or r."offset" >= p.committed_offset"""

_OBJECTS = _RECORDS + """
, objs as (
  select *, case when value is not null and json_valid(value)
                      and json_type(value::json) = 'OBJECT' then value::json end as j
  from recs),
fields as (
  select *,
    case json_type(j, '$.location') when 'VARCHAR' then json_extract_string(j, '$.location')
         when 'NULL' then null else json_extract(j, '$.location')::varchar end as location,
    case json_type(j, '$.type') when 'VARCHAR' then json_extract_string(j, '$.type')
         when 'NULL' then null else json_extract(j, '$.type')::varchar end as type,
    case json_type(j, '$.weatherStation') when 'VARCHAR'
           then json_extract_string(j, '$.weatherStation')
         when 'NULL' then null else json_extract(j, '$.weatherStation')::varchar end
      as payload_station,
    json_type(j, '$.temperature') as ttype,
    case json_type(j, '$.temperature') when 'VARCHAR'
           then json_extract_string(j, '$.temperature')
         else json_extract(j, '$.temperature')::varchar end as ttext
  from objs),
judged as (
  select *,
    case when value is null then 'null value'
         when j is null then 'not a single JSON object'
         when location is null then 'location missing or null'
         when topic = 'wx.station-readings' and (ttype is null or ttype = 'NULL')
           then 'temperature missing or null'
         when topic = 'wx.station-readings' and not (
             (ttype in ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
              and isfinite(ttext::double))
             or (ttype = 'VARCHAR' and regexp_full_match(
                   ttext, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 and isfinite(ttext::double)))
           then 'temperature not a finite number'
         when topic = 'wx.station-alerts' and type is null then 'type missing or null'
    end as reason
  from fields)"""

QUARANTINE_SQL = _OBJECTS + """
select topic, "partition", "offset", key, value, "timestamp", reason
from judged where reason is not null"""

KEY_PAYLOAD_MISMATCH_SQL = _OBJECTS + """
select topic, "partition", "offset", key, payload_station
from judged where reason is null
  and (key is null or payload_station is null or key <> payload_station)"""

REPLAYED_ROWS_PER_PARTITION_SQL = """
with rows as (select * from reading_records union all select * from alert_records)
select topic, "partition", count(*) as n_rows,
       count(distinct "offset") as n_records,
       count(*) - count(distinct "offset") as n_copies
from rows group by topic, "partition" """

CONSUMER_DELAY_SQL = _RECORDS + """
, members as (select distinct group_id, topic, "partition" from consumer_offsets),
waits as (
  select m.group_id, m.topic, m."partition", r."offset",
         (epoch_us(min(c.committed_at)) - epoch_us(r."timestamp")) / 1e6 as delay
  from members m
  join recs r on r.topic = m.topic and r."partition" = m."partition"
  left join consumer_offsets c on c.group_id = m.group_id and c.topic = m.topic
   and c."partition" = m."partition" and c.committed_offset > r."offset"
  group by m.group_id, m.topic, m."partition", r."offset", r."timestamp")
select group_id, topic, "partition", count(delay) as n_processed,
       count("offset") - count(delay) as n_pending, avg(delay) as avg_delay_s, max(delay) as max_delay_s
from members left join waits using (group_id, topic, "partition") group by all"""
