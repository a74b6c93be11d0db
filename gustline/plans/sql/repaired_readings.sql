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
), quarantined AS (
    SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON)
                   WHEN json_valid(txt) AND json_type(txt) = 'ARRAY' AND json_array_length(txt) = 1
                        AND json_type(txt, '$[0]') = 'OBJECT' THEN json_extract(txt, '$[0]') END AS body
    FROM decoded JOIN (SELECT "partition" AS p, "offset" AS o, any_value(txt) AS txt FROM raw GROUP BY ALL) ON p = "partition" AND o = "offset"
    WHERE wind_mph IS NULL OR localtime IS NULL
), named AS (
    SELECT "partition", "offset", body,
           list_filter(json_keys(body), lambda k: lower(k) = 'wind_mph') AS winds,
           list_filter(json_keys(body), lambda k: lower(k) = 'localtime') AS times
    FROM quarantined
), found AS (
    SELECT "partition", "offset", json_extract(body, '$."' || winds[1] || '"') AS w, json_extract(body, '$."' || times[1] || '"') AS t
    FROM named WHERE len(winds) = 1 AND len(times) = 1
), texts AS (
    SELECT "partition", "offset", CASE WHEN json_type(w) IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN w ->> '$' END AS wind,
           CASE WHEN json_type(t) <> 'NULL' THEN t ->> '$' END AS localtime
    FROM found
)
SELECT "partition", "offset", CAST(wind AS DOUBLE) AS wind_mph, localtime FROM texts
WHERE localtime IS NOT NULL AND regexp_full_match(wind, 'NaN|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
