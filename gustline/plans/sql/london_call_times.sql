-- DuckDB over the tables registered as views under their own names.
SELECT response_id, strftime(timezone('Europe/London', fetched_at), '%Y-%m-%d %H:%M:%S') AS localtime
FROM api_responses
