-- DuckDB over the tables registered as views under their own names.
WITH declared AS (
    SELECT prefix, kind, unnest(names) AS name FROM (VALUES
        ('', 'object', ['location', 'current']),
        ('location.', 'string', ['name', 'region', 'country', 'tz_id', 'localtime']),
        ('location.', 'number', ['lat', 'lon']),
        ('location.', 'whole', ['localtime_epoch']),
        ('current.', 'whole', ['last_updated_epoch', 'is_day', 'wind_degree', 'humidity', 'cloud']),
        ('current.', 'string', ['last_updated', 'wind_dir']),
        ('current.', 'number', ['temp_c', 'temp_f', 'wind_mph', 'wind_kph', 'pressure_mb', 'pressure_in', 'precip_mm', 'precip_in', 'feelslike_c', 'feelslike_f', 'vis_km', 'vis_miles', 'uv', 'gust_mph', 'gust_kph']),
        ('current.', 'object', ['condition']),
        ('current.condition.', 'string', ['text', 'icon']),
        ('current.condition.', 'whole', ['code'])) AS t(prefix, kind, names)
), bodies AS (
    SELECT response_id, CAST(body AS JSON) AS j FROM api_responses WHERE json_valid(body)
), objects AS (
    SELECT response_id, j FROM bodies WHERE json_type(j) = 'OBJECT'
    UNION ALL SELECT response_id, unnest(CAST(j AS JSON[])) FROM bodies WHERE json_type(j) = 'ARRAY'
), structs AS (
    SELECT response_id, p.prefix, CASE WHEN p.path = '$' THEN j ELSE json_extract(j, p.path) END AS s FROM objects,
        (VALUES ('', '$'), ('location.', '$.location'), ('current.', '$.current'),
                ('current.condition.', '$.current.condition')) AS p(prefix, path)
), members AS (
    SELECT response_id, prefix, s, unnest(json_keys(s)) AS name FROM structs WHERE json_type(s) = 'OBJECT'
), typed AS (
    SELECT response_id, prefix, name, json_type(s, '$."' || name || '"') AS found FROM members
), judged AS (
    SELECT response_id, t.prefix || t.name AS path,
           CASE WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN found = 'VARCHAR' THEN 'string' ELSE lower(found) END AS json_type,
           kind IS NOT NULL AND (found = 'NULL' OR (kind = 'string' AND found = 'VARCHAR') OR (kind = 'object' AND found = 'OBJECT')
               OR (kind = 'number' AND found IN ('BIGINT', 'UBIGINT', 'DOUBLE')) OR (kind = 'whole' AND found IN ('BIGINT', 'UBIGINT'))) AS fits
    FROM typed t LEFT JOIN declared d ON t.prefix = d.prefix AND t.name = d.name
)
SELECT path, json_type, count(DISTINCT response_id) AS n_replies FROM judged WHERE NOT fits GROUP BY path, json_type
