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
), newest AS (
    SELECT wind_mph FROM decoded
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY localtime DESC NULLS LAST, arrived_at DESC, "partition" DESC, "offset" DESC) = 1
), speeds AS (
    SELECT wind_mph, count(*) AS n FROM newest WHERE wind_mph IS NOT NULL AND NOT isnan(wind_mph) GROUP BY wind_mph
)
SELECT wind_mph AS threshold, CAST(sum(n) OVER (ORDER BY wind_mph DESC) - n AS BIGINT) AS n_alerts FROM speeds
