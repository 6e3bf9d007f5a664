"""Reference SQL for the clean telemetry table and the payload profile in ``curation.py``."""

from stormline.plans.reference_sql import DECODED_CTES

CLEAN_TELEMETRY_SQL = DECODED_CTES + """
, sent as (
  select topic, min(("partition", "offset")) as pos
  from (select * from reading_records union all select * from alert_records)
  group by topic, key, value, "timestamp"),
decoded as (
  select 'wx.station-readings' as topic, "partition", "offset", station, location, null as type, temperature, ts
  from readings
  union all
  select 'wx.station-alerts', "partition", "offset", station, location, type, null, ts from alerts),
cleaned as (
  select d.topic, d."partition", d."offset", upper(trim(nfc_normalize(station), ' ')) as station,
         trim(nfc_normalize(location), ' ') as location, lower(trim(nfc_normalize(type), ' ')) as type,
         temperature, ts
  from decoded d join sent s on s.topic = d.topic and s.pos = (d."partition", d."offset")),
ranked as (
  select lower(location) as place, location as spelling,
         row_number() over (partition by lower(location) order by count(*) desc, location) as rank
  from cleaned group by location)
select topic, "partition", "offset", station, spelling as location, type, temperature, ts
from cleaned join ranked on place = lower(location) and rank = 1"""

PAYLOAD_FIELD_PROFILE_SQL = """
with objects as (
  select distinct topic, "partition", "offset", value::json as j
  from (select * from reading_records union all select * from alert_records)
  where case when json_valid(value) then json_type(value::json) end = 'OBJECT'),
fields as (select topic, "partition", "offset", j, unnest(json_keys(j)) as field from objects),
typed as (
  select topic, field,
         case json_type(json_extract(j, '$."' || field || '"')) when 'VARCHAR' then 'string'
              when 'BOOLEAN' then 'boolean' when 'NULL' then 'null' when 'OBJECT' then 'object'
              when 'ARRAY' then 'array' else 'number' end as json_type
  from fields),
totals as (select topic, count(*) as total from objects group by topic)
select topic, field, json_type, count(*) as n from typed group by all
union all
select topic, field, 'missing', total - count(*) from typed join totals using (topic)
group by topic, field, total having total > count(*)"""
