-- The ready opt-in bundle with the smallest name (DuckDB).
SELECT min(regexp_extract(object_name, '([^/]*)$', 1)) AS file_name FROM landing_files z
WHERE starts_with(object_name, 'optin/') AND suffix(object_name, '_csv.zip')
  AND EXISTS (SELECT 1 FROM landing_files d WHERE d.object_name = z.object_name || '.done')
HAVING count(*) > 0
