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
), next_batch AS (
    SELECT coalesce(max(batch_id), -1) + 1 AS b FROM wind_cells
), new_versions AS (
    SELECT localtime AS row_key, 'cf' AS family, 'wind_mph' AS qualifier, CASE WHEN wind_mph IS NULL THEN NULL
         WHEN isnan(wind_mph) THEN 'NaN'
         WHEN isinf(wind_mph) THEN CASE WHEN wind_mph > 0 THEN 'Infinity' ELSE '-Infinity' END
         WHEN wind_mph = 0 THEN CASE WHEN CAST(wind_mph AS VARCHAR) LIKE '-%' THEN '-0.0' ELSE '0.0' END
         WHEN abs(wind_mph) >= 1e7 OR abs(wind_mph) < 1e-3
              THEN CAST(wind_mph / pow(10, floor(log10(abs(wind_mph)))) AS VARCHAR) || 'E'
                   || CAST(CAST(floor(log10(abs(wind_mph))) AS BIGINT) AS VARCHAR)
         ELSE CAST(wind_mph AS VARCHAR) END AS value,
           (SELECT b FROM next_batch) AS batch_id,
           row_number() OVER (ORDER BY arrived_at, "partition", "offset") AS seq
    FROM decoded WHERE localtime <> '' AND wind_mph IS NOT NULL
), versions AS (
    SELECT row_key, family, qualifier, value, batch_id, seq FROM wind_cells WHERE value IS NOT NULL
    UNION ALL SELECT * FROM new_versions
)
SELECT row_key, family, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY batch_id DESC, seq DESC) AS r
    FROM versions WHERE row_key <> '')
WHERE r = 1
