-- DuckDB over the tables registered as views under their own names.
WITH replies AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM api_responses
), counting AS (
    SELECT location_id, response_id, fetched_at, CASE WHEN json_type(j, '$.current.wind_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.wind_mph') AS DOUBLE) END AS wind_mph FROM replies
)
SELECT location_id, response_id, fetched_at, wind_mph FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) AS r
    FROM counting WHERE wind_mph IS NOT NULL)
WHERE r = 1
