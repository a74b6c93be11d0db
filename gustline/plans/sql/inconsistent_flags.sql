-- DuckDB over the tables registered as views under their own names.
SELECT wind_mph, localtime, is_alert, expected FROM (
    SELECT *, CASE WHEN wind_mph > 8.0 OR isnan(wind_mph) THEN 1 ELSE 0 END AS expected FROM wind_history)
WHERE is_alert <> expected
