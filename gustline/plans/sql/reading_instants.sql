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
), shown AS (
    SELECT *, CASE WHEN regexp_full_match(localtime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_cast(localtime AS TIMESTAMP) END AS wall
    FROM decoded
), passes AS (
    -- London clocks show UTC in winter and one hour more in summer.
    SELECT *, CASE WHEN timezone('Europe/London', timezone('UTC', wall)) = wall THEN timezone('UTC', wall) END AS winter,
           CASE WHEN timezone('Europe/London', timezone('UTC', wall - INTERVAL 1 HOUR)) = wall
                THEN timezone('UTC', wall - INTERVAL 1 HOUR) END AS summer
    FROM shown
)
SELECT "partition", "offset", localtime, wind_mph,
       CASE WHEN winter IS NULL OR (summer IS NOT NULL AND winter > arrived_at)
            THEN summer ELSE winter END AS measured_at
FROM passes
