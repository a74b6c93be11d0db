-- DuckDB over the tables registered as views under their own names.
WITH raw AS (
    SELECT "partition", "offset", arrived_at, try(decode(key)) AS station, try(decode(value)) AS txt
    FROM topic_messages
), obj AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM raw
), decoded AS (
    SELECT "partition", "offset", arrived_at, station,
           CASE WHEN json_type(j, '$.wind_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     THEN CAST(json_extract_string(j, '$.wind_mph') AS DOUBLE)
                WHEN json_type(j, '$.wind_mph') = 'VARCHAR' AND json_extract_string(j, '$.wind_mph') = 'NaN'
                     THEN CAST('NaN' AS DOUBLE) END AS wind_mph,
           CASE WHEN json_type(j, '$.localtime') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(j, '$.localtime') AS VARCHAR)
                WHEN json_type(j, '$.localtime') <> 'NULL' THEN json_extract_string(j, '$.localtime') END AS localtime
    FROM obj
), last_delivery AS (
    SELECT station, localtime, wind_mph FROM (
        SELECT *, row_number() OVER (PARTITION BY station, localtime
                                     ORDER BY arrived_at DESC, "partition" DESC, "offset" DESC) AS r
        FROM decoded
        WHERE station IS NOT NULL AND regexp_full_match(localtime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'))
    WHERE r = 1
)
SELECT station, substr(localtime, 1, 10) AS day, count(*) AS n_readings,
       max(CASE WHEN NOT isnan(wind_mph) THEN wind_mph END) AS max_wind,
       sum(CASE WHEN wind_mph > 8.0 OR isnan(wind_mph) THEN 1 ELSE 0 END) AS n_flagged
FROM last_delivery GROUP BY station, substr(localtime, 1, 10)
