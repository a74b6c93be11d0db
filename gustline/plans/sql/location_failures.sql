-- DuckDB over the tables registered as views under their own names.
WITH replies AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM api_responses
), calls AS (
    SELECT location_id, fetched_at, coalesce(status BETWEEN 200 AND 299
           AND json_type(j, '$.current.wind_mph') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) AS good FROM replies
), last AS (
    SELECT location_id, max(fetched_at) AS last_reading_at FROM calls WHERE good GROUP BY location_id
)
SELECT l.location_id, l.station, last.last_reading_at,
       (SELECT count(*) FROM calls c WHERE c.location_id = l.location_id AND NOT c.good
           AND (last.last_reading_at IS NULL OR c.fetched_at > last.last_reading_at)) AS n_failed_since
FROM locations l LEFT JOIN last ON last.location_id = l.location_id WHERE l.active
