-- DuckDB over the tables registered as views under their own names.
SELECT DISTINCT localtime FROM wind_history
