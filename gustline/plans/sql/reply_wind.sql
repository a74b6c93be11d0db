-- DuckDB over the tables registered as views under their own names.
WITH replies AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM api_responses
)
SELECT response_id, CASE WHEN json_type(j, '$.current.wind_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.wind_mph') AS DOUBLE) END AS wind_mph FROM replies
