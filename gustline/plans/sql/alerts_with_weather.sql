-- DuckDB over the tables registered as views under their own names.
WITH alerts AS (
    SELECT run_name, batch_id, station, min(written_at) AS alerted_at FROM alert_outbox
    WHERE station IS NOT NULL GROUP BY run_name, batch_id, station
), replies AS (
    SELECT station, response_id, fetched_at, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM api_responses JOIN locations USING (location_id)
), counting AS (
    SELECT station, response_id, fetched_at, CAST(json_extract_string(j, '$.current.wind_mph') AS DOUBLE) AS wind_mph,
           CASE WHEN json_type(j, '$.current.gust_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract_string(j, '$.current.gust_mph') AS DOUBLE) END AS gust_mph,
           CASE WHEN json_type(j, '$.current.condition.text') = 'VARCHAR'
                THEN json_extract_string(j, '$.current.condition.text') END AS condition
    FROM replies WHERE json_type(j, '$.current.wind_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
)
SELECT run_name, batch_id, a.station, alerted_at, response_id, fetched_at, wind_mph, gust_mph, condition
FROM alerts a LEFT JOIN counting c ON a.station = c.station AND fetched_at <= alerted_at
QUALIFY row_number() OVER (PARTITION BY run_name, batch_id, a.station ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
