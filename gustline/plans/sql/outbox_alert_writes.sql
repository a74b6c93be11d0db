-- DuckDB over the tables registered as views under their own names.
SELECT run_name, batch_id, station, min(written_at) AS first_written_at, count(*) AS n_writes
FROM alert_outbox GROUP BY run_name, batch_id, station
