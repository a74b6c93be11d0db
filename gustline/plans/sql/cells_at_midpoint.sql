-- DuckDB over the tables registered as views under their own names.
WITH current_cells AS (
    SELECT row_key, family, qualifier, value, batch_id, seq FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY batch_id DESC, seq DESC) AS r
        FROM wind_cells WHERE value IS NOT NULL AND row_key <> ''
          AND batch_id <= (SELECT (min(batch_id) + max(batch_id)) // 2 FROM wind_cells))
    WHERE r = 1
)
SELECT row_key, family, qualifier, value FROM current_cells
