-- DuckDB over the tables registered as views under their own names.
SELECT location_id,
       'https://weather.example/v1/current.json?q='
       || replace(replace(replace(url_encode(city), '%20', '+'), '~', '%7E'), '%2A', '*') AS url
FROM locations
