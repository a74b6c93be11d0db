-- DuckDB over the tables registered as views under their own names.
WITH current_cells AS (
    SELECT row_key, family, qualifier, value, batch_id, seq FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY batch_id DESC, seq DESC) AS r
        FROM wind_cells WHERE value IS NOT NULL AND row_key <> '')
    WHERE r = 1
)
SELECT row_key,
       max(CASE WHEN qualifier = 'wind_mph' THEN value END) AS wind_mph,
       max(CASE WHEN qualifier = 'humidity' THEN value END) AS humidity,
       max(CASE WHEN qualifier = 'gust_mph' THEN value END) AS gust_mph
FROM current_cells WHERE family = 'cf' AND qualifier IN ('wind_mph', 'humidity', 'gust_mph')
GROUP BY row_key
