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
), first_seen AS (
    SELECT localtime, min(day) AS day FROM (
        SELECT localtime, DATE '0001-01-01' AS day FROM wind_history
        UNION ALL SELECT localtime, CAST(timezone('UTC', arrived_at) AS DATE) FROM decoded)
    WHERE localtime IS NOT NULL GROUP BY localtime
), days AS (SELECT DISTINCT CAST(timezone('UTC', arrived_at) AS DATE) AS day FROM topic_messages)
SELECT day, CAST((SELECT count(*) FROM first_seen f WHERE f.day <= days.day) AS DOUBLE) AS n_keys FROM days
