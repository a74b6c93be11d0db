-- DuckDB over the tables registered as views under their own names.
SELECT localtime, count(*) AS n_rows,
       count(DISTINCT wind_mph) + max(CASE WHEN wind_mph IS NULL THEN 1 ELSE 0 END) AS n_values
FROM wind_history GROUP BY localtime HAVING count(*) >= 2
