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
), flagged AS (
    SELECT *, CASE WHEN wind_mph > 8.0 OR isnan(wind_mph) THEN 1 ELSE 0 END AS is_alert FROM decoded
), alerts AS (
    SELECT batch_id, localtime, wind_mph FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY localtime DESC NULLS LAST, arrived_at DESC, "partition" DESC, "offset" DESC) AS r FROM decoded)
    WHERE r = 1 AND wind_mph > 8.0 AND NOT isnan(wind_mph)
), firsts AS (
    SELECT localtime, min(batch_id) AS first_batch FROM decoded WHERE localtime IS NOT NULL GROUP BY localtime
), held AS (
    SELECT DISTINCT localtime FROM wind_history WHERE localtime IS NOT NULL
)
SELECT a.batch_id, a.localtime, a.wind_mph FROM alerts a JOIN firsts USING (localtime)
WHERE a.localtime IN (SELECT localtime FROM held) OR firsts.first_batch < a.batch_id
