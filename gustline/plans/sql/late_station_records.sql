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
), per_batch AS (
    SELECT station, batch_id, max(localtime) AS bmax FROM decoded
    WHERE station IS NOT NULL AND localtime IS NOT NULL GROUP BY station, batch_id
), prior AS (
    SELECT station, batch_id,
           max(bmax) OVER (PARTITION BY station ORDER BY batch_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM per_batch
)
SELECT d.batch_id, d."partition", d."offset", d.station, d.localtime, p.newest_before
FROM decoded d JOIN prior p ON d.station = p.station AND d.batch_id = p.batch_id
WHERE d.localtime < p.newest_before
