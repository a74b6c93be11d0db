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
), stored AS (
    SELECT localtime, wind_mph FROM (
        SELECT *, min(batch_id) OVER (PARTITION BY localtime) AS fb FROM decoded WHERE localtime IS NOT NULL)
    WHERE batch_id = fb
), keyed AS (
    SELECT localtime, wind_mph AS keyed_wind FROM (
        SELECT *, row_number() OVER (PARTITION BY localtime
                                     ORDER BY batch_id DESC, arrived_at DESC, "partition" DESC, "offset" DESC) AS r
        FROM decoded WHERE localtime <> '' AND wind_mph IS NOT NULL)
    WHERE r = 1
)
SELECT localtime, keyed_wind, count(*) AS n_history,
       sum(CASE WHEN s.wind_mph IS NOT DISTINCT FROM k.keyed_wind THEN 0 ELSE 1 END) AS n_differing
FROM stored s JOIN keyed k USING (localtime)
GROUP BY localtime, keyed_wind
HAVING sum(CASE WHEN s.wind_mph IS NOT DISTINCT FROM k.keyed_wind THEN 0 ELSE 1 END) > 0
