-- DuckDB over the tables registered as views under their own names.
SELECT wind_mph, localtime,
       '{' || concat_ws(',',
           CASE WHEN wind_mph IS NOT NULL THEN '"wind_mph":' ||
                CASE WHEN isnan(wind_mph) THEN '"NaN"' ELSE CASE WHEN wind_mph IS NULL THEN NULL
         WHEN isnan(wind_mph) THEN 'NaN'
         WHEN isinf(wind_mph) THEN CASE WHEN wind_mph > 0 THEN 'Infinity' ELSE '-Infinity' END
         WHEN wind_mph = 0 THEN CASE WHEN CAST(wind_mph AS VARCHAR) LIKE '-%' THEN '-0.0' ELSE '0.0' END
         WHEN abs(wind_mph) >= 1e7 OR abs(wind_mph) < 1e-3
              THEN CAST(wind_mph / pow(10, floor(log10(abs(wind_mph)))) AS VARCHAR) || 'E'
                   || CAST(CAST(floor(log10(abs(wind_mph))) AS BIGINT) AS VARCHAR)
         ELSE CAST(wind_mph AS VARCHAR) END END END,
           CASE WHEN localtime IS NOT NULL THEN '"localtime":' || CAST(to_json(localtime) AS VARCHAR) END) || '}' AS value
FROM wind_history
