-- Every landed object with folder, base name, extension and flags (DuckDB).
SELECT object_name,
       CASE WHEN strpos(object_name, '/') > 0 THEN split_part(object_name, '/', 1) ELSE '' END AS folder,
       regexp_extract(object_name, '([^/]*)$', 1) AS base_name,
       CASE WHEN strpos(regexp_extract(object_name, '([^/]*)$', 1), '.') > 0
            THEN lower(regexp_extract(regexp_extract(object_name, '([^/]*)$', 1), '([^.]*)$', 1)) ELSE '' END AS extension,
       (suffix(object_name, '.done') OR suffix(object_name, '.tag')) AS is_marker,
       size_bytes = 0 AS is_empty, size_bytes, timezone('UTC', updated_ts) AS updated_ts
FROM landing_files
