"""Shared pieces of the reference SQL that states query results independently.

The reference SQL is written for an in-process SQL engine (DuckDB) over the
same Parquet tables registered as views under their table names. It decodes
payloads with the engine's own JSON functions and expresses joins in a
different form from the Spark plans (EXISTS for band existence, inequality
joins for as-of totals), so agreement is a real check.
"""

# Decoded readings and alerts, one row per record (partition, offset).
DECODED_CTES = r"""
with reading_raw as (select distinct * from reading_records),
reading_obj as (
  select key, "timestamp", "partition", "offset",
         case when value is not null and json_valid(value)
                   and json_type(value::json) = 'OBJECT' then value::json end as j
  from reading_raw),
readings as (
  select * from (
    select key as station,
      case json_type(j, '$.location') when 'VARCHAR' then json_extract_string(j, '$.location')
           when 'NULL' then null else json_extract(j, '$.location')::varchar end as location,
      case when json_type(j, '$.temperature') in ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
             then json_extract(j, '$.temperature')::varchar::double
           when json_type(j, '$.temperature') = 'VARCHAR'
             and regexp_full_match(json_extract_string(j, '$.temperature'),
                                   '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             then json_extract_string(j, '$.temperature')::double end as temperature,
      "timestamp" as ts, "partition", "offset"
    from reading_obj where j is not null) d
  where location is not null and temperature is not null and isfinite(temperature)),
alert_raw as (select distinct * from alert_records),
alert_obj as (
  select key, "timestamp", "partition", "offset",
         case when value is not null and json_valid(value)
                   and json_type(value::json) = 'OBJECT' then value::json end as j
  from alert_raw),
alerts as (
  select * from (
    select key as station,
      case json_type(j, '$.location') when 'VARCHAR' then json_extract_string(j, '$.location')
           when 'NULL' then null else json_extract(j, '$.location')::varchar end as location,
      case json_type(j, '$.type') when 'VARCHAR' then json_extract_string(j, '$.type')
           when 'NULL' then null else json_extract(j, '$.type')::varchar end as type,
      "timestamp" as ts, "partition", "offset"
    from alert_obj where j is not null) d
  where location is not null and type is not null)
"""

# Start of the UTC hour holding ts, and the UTC day of ts.
HOUR_OF_TS = "to_timestamp((epoch_us(ts) // 3600000000) * 3600)"
DAY_OF_TS = "(DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER))"
