-- DuckDB over the tables registered as views under their own names.
WITH bodies AS (
    SELECT response_id, fetched_at, body, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type
    FROM api_responses WHERE body IS NOT NULL AND trim(body) <> ''
), records AS (
    SELECT response_id, fetched_at, CASE WHEN body_type = 'OBJECT' THEN body END AS j
    FROM bodies WHERE body_type IS DISTINCT FROM 'ARRAY'
    UNION ALL
    SELECT response_id, fetched_at, CASE WHEN json_type(e) = 'OBJECT' THEN CAST(e AS VARCHAR) END AS j FROM (
        SELECT response_id, fetched_at,
               unnest(CASE WHEN body_type = 'ARRAY' THEN json_extract(body, '$[*]') END) AS e
        FROM bodies WHERE body_type = 'ARRAY')
), readings AS (
    SELECT response_id, CASE WHEN json_type(j, '$.current.wind_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.wind_mph') AS DOUBLE) END AS wind_mph,
           strftime(timezone('Europe/London', fetched_at), '%Y-%m-%d %H:%M:%S') AS localtime
    FROM records
)
SELECT response_id, wind_mph, localtime,
       '{' || concat_ws(',',
           CASE WHEN wind_mph IS NOT NULL THEN '"wind_mph":' ||
                CASE WHEN isnan(wind_mph) THEN '"NaN"' ELSE CASE WHEN wind_mph IS NULL THEN NULL
         WHEN isnan(wind_mph) THEN 'NaN'
         WHEN isinf(wind_mph) THEN CASE WHEN wind_mph > 0 THEN 'Infinity' ELSE '-Infinity' END
         WHEN wind_mph = 0 THEN CASE WHEN CAST(wind_mph AS VARCHAR) LIKE '-%' THEN '-0.0' ELSE '0.0' END
         WHEN abs(wind_mph) >= 1e7 OR abs(wind_mph) < 1e-3
              THEN CAST(wind_mph / pow(10, floor(log10(abs(wind_mph)))) AS VARCHAR) || 'E'
                   || CAST(CAST(floor(log10(abs(wind_mph))) AS BIGINT) AS VARCHAR)
         ELSE CAST(wind_mph AS VARCHAR) END END END,
           '"localtime":' || CAST(to_json(localtime) AS VARCHAR)) || '}' AS value
FROM readings
