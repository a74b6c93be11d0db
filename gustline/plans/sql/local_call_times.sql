-- DuckDB over the tables registered as views under their own names.
SELECT r.response_id, l.tz_id,
       CASE WHEN l.tz_id IS NOT NULL THEN strftime(timezone(l.tz_id, r.fetched_at), '%Y-%m-%d %H:%M:%S') END AS localtime
FROM api_responses r LEFT JOIN locations l ON r.location_id = l.location_id
