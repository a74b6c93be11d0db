-- DuckDB over the tables registered as views under their own names.
WITH replies AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM api_responses
)
SELECT response_id, status,
       CASE WHEN json_type(j, '$.location.name') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, '$.location.name') AS VARCHAR) WHEN json_type(j, '$.location.name') <> 'NULL' THEN json_extract_string(j, '$.location.name') END AS location_name,
       CASE WHEN json_type(j, '$.location.region') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, '$.location.region') AS VARCHAR) WHEN json_type(j, '$.location.region') <> 'NULL' THEN json_extract_string(j, '$.location.region') END AS location_region,
       CASE WHEN json_type(j, '$.location.country') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, '$.location.country') AS VARCHAR) WHEN json_type(j, '$.location.country') <> 'NULL' THEN json_extract_string(j, '$.location.country') END AS location_country,
       CASE WHEN json_type(j, '$.location.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.location.lat') AS DOUBLE) END AS location_lat,
       CASE WHEN json_type(j, '$.location.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.location.lon') AS DOUBLE) END AS location_lon,
       CASE WHEN json_type(j, '$.location.tz_id') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, '$.location.tz_id') AS VARCHAR) WHEN json_type(j, '$.location.tz_id') <> 'NULL' THEN json_extract_string(j, '$.location.tz_id') END AS location_tz_id,
       CASE WHEN json_type(j, '$.location.localtime_epoch') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.location.localtime_epoch') AS BIGINT) END AS location_localtime_epoch,
       CASE WHEN json_type(j, '$.location.localtime') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, '$.location.localtime') AS VARCHAR) WHEN json_type(j, '$.location.localtime') <> 'NULL' THEN json_extract_string(j, '$.location.localtime') END AS location_localtime,
       CASE WHEN json_type(j, '$.current.last_updated_epoch') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.current.last_updated_epoch') AS BIGINT) END AS current_last_updated_epoch,
       CASE WHEN json_type(j, '$.current.last_updated') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, '$.current.last_updated') AS VARCHAR) WHEN json_type(j, '$.current.last_updated') <> 'NULL' THEN json_extract_string(j, '$.current.last_updated') END AS current_last_updated,
       CASE WHEN json_type(j, '$.current.temp_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.temp_c') AS DOUBLE) END AS current_temp_c,
       CASE WHEN json_type(j, '$.current.temp_f') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.temp_f') AS DOUBLE) END AS current_temp_f,
       CASE WHEN json_type(j, '$.current.is_day') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.current.is_day') AS INTEGER) END AS current_is_day,
       CASE WHEN json_type(j, '$.current.condition.text') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, '$.current.condition.text') AS VARCHAR) WHEN json_type(j, '$.current.condition.text') <> 'NULL' THEN json_extract_string(j, '$.current.condition.text') END AS current_condition_text,
       CASE WHEN json_type(j, '$.current.condition.icon') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, '$.current.condition.icon') AS VARCHAR) WHEN json_type(j, '$.current.condition.icon') <> 'NULL' THEN json_extract_string(j, '$.current.condition.icon') END AS current_condition_icon,
       CASE WHEN json_type(j, '$.current.condition.code') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.current.condition.code') AS INTEGER) END AS current_condition_code,
       CASE WHEN json_type(j, '$.current.wind_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.wind_mph') AS DOUBLE) END AS current_wind_mph,
       CASE WHEN json_type(j, '$.current.wind_kph') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.wind_kph') AS DOUBLE) END AS current_wind_kph,
       CASE WHEN json_type(j, '$.current.wind_degree') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.current.wind_degree') AS INTEGER) END AS current_wind_degree,
       CASE WHEN json_type(j, '$.current.wind_dir') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, '$.current.wind_dir') AS VARCHAR) WHEN json_type(j, '$.current.wind_dir') <> 'NULL' THEN json_extract_string(j, '$.current.wind_dir') END AS current_wind_dir,
       CASE WHEN json_type(j, '$.current.pressure_mb') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.pressure_mb') AS DOUBLE) END AS current_pressure_mb,
       CASE WHEN json_type(j, '$.current.pressure_in') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.pressure_in') AS DOUBLE) END AS current_pressure_in,
       CASE WHEN json_type(j, '$.current.precip_mm') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.precip_mm') AS DOUBLE) END AS current_precip_mm,
       CASE WHEN json_type(j, '$.current.precip_in') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.precip_in') AS DOUBLE) END AS current_precip_in,
       CASE WHEN json_type(j, '$.current.humidity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.current.humidity') AS INTEGER) END AS current_humidity,
       CASE WHEN json_type(j, '$.current.cloud') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.current.cloud') AS INTEGER) END AS current_cloud,
       CASE WHEN json_type(j, '$.current.feelslike_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.feelslike_c') AS DOUBLE) END AS current_feelslike_c,
       CASE WHEN json_type(j, '$.current.feelslike_f') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.feelslike_f') AS DOUBLE) END AS current_feelslike_f,
       CASE WHEN json_type(j, '$.current.vis_km') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.vis_km') AS DOUBLE) END AS current_vis_km,
       CASE WHEN json_type(j, '$.current.vis_miles') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.vis_miles') AS DOUBLE) END AS current_vis_miles,
       CASE WHEN json_type(j, '$.current.uv') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.uv') AS DOUBLE) END AS current_uv,
       CASE WHEN json_type(j, '$.current.gust_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.gust_mph') AS DOUBLE) END AS current_gust_mph,
       CASE WHEN json_type(j, '$.current.gust_kph') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.gust_kph') AS DOUBLE) END AS current_gust_kph
FROM replies
