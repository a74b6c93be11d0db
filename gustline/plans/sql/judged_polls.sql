-- DuckDB over the tables registered as views under their own names.
WITH bodies AS (
    SELECT response_id, fetched_at, body, CASE WHEN json_valid(body) THEN json_type(body) END AS body_type
    FROM api_responses WHERE body IS NOT NULL AND trim(body) <> ''
), records AS (
    SELECT response_id, fetched_at, CASE WHEN body_type = 'OBJECT' THEN body END AS j, 0 AS position
    FROM bodies WHERE body_type IS DISTINCT FROM 'ARRAY'
    UNION ALL
    SELECT response_id, fetched_at, CASE WHEN json_type(e) = 'OBJECT' THEN CAST(e AS VARCHAR) END AS j, position FROM (
        SELECT response_id, fetched_at,
               unnest(CASE WHEN body_type = 'ARRAY' THEN json_extract(body, '$[*]') END) AS e,
               generate_subscripts(CASE WHEN body_type = 'ARRAY' THEN json_extract(body, '$[*]') END, 1) AS position
        FROM bodies WHERE body_type = 'ARRAY')
), readings AS (
    SELECT poll_id, response_id, position,
           CASE WHEN json_type(j, '$.current.wind_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.current.wind_mph') AS DOUBLE) END AS wind_mph,
           strftime(timezone('Europe/London', fetched_at), '%Y-%m-%d %H:%M:%S') AS localtime
    FROM records JOIN poll_calls USING (response_id)
)
SELECT poll_id, response_id, wind_mph, localtime, CASE WHEN wind_mph > 8.0 THEN 1 ELSE 0 END AS is_alert,
       localtime NOT IN (SELECT localtime FROM wind_history WHERE localtime IS NOT NULL)
           AND poll_id = min(poll_id) OVER (PARTITION BY localtime) AS stored,
       coalesce(wind_mph > 8.0, false) AND row_number() OVER (
           PARTITION BY poll_id ORDER BY localtime DESC, response_id DESC, position DESC) = 1 AS notified
FROM readings
