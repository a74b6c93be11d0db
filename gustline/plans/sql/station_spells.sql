-- DuckDB over the tables registered as views under their own names.
WITH raw AS (
    SELECT "partition", "offset", arrived_at, key, value,
           epoch_us(arrived_at) // 5000000 AS batch_id,
           try(decode(key)) AS station,
           try(decode(value)) AS txt
    FROM topic_messages
), obj AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM raw
), decoded AS (
    SELECT "partition", "offset", arrived_at, key, value, batch_id, station,
           CASE WHEN json_type(j, '$.wind_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     THEN CAST(json_extract_string(j, '$.wind_mph') AS DOUBLE)
                WHEN json_type(j, '$.wind_mph') = 'VARCHAR' AND json_extract_string(j, '$.wind_mph') = 'NaN'
                     THEN CAST('NaN' AS DOUBLE) END AS wind_mph,
           CASE WHEN json_type(j, '$.localtime') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, '$.localtime') AS VARCHAR)
                WHEN json_type(j, '$.localtime') <> 'NULL' THEN json_extract_string(j, '$.localtime') END AS localtime
    FROM obj
), readings AS (
    SELECT station, localtime, wind_mph FROM decoded
    WHERE station IS NOT NULL AND wind_mph IS NOT NULL AND NOT isnan(wind_mph)
      AND regexp_full_match(localtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    QUALIFY row_number() OVER (PARTITION BY station, localtime ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) = 1
), numbered AS (
    SELECT *, count(*) FILTER (WHERE wind_mph <= 8.0) OVER (PARTITION BY station ORDER BY localtime) AS drops FROM readings
)
SELECT station, min(localtime) AS started, max(localtime) AS ended, count(*) AS n_readings, max(wind_mph) AS max_wind
FROM numbered WHERE wind_mph > 8.0 GROUP BY station, drops
