-- The oldest ready, non-duplicate snapshot (DuckDB).
WITH s AS (
    SELECT regexp_extract(object_name, '([^/]*)$', 1) AS reference_file_name, object_name,
           CAST(regexp_extract(object_name, '_([0-9]{14})_REFERENCE', 1) AS BIGINT) AS ts
    FROM landing_files
    WHERE starts_with(object_name, 'reference/')
      AND regexp_full_match(regexp_extract(object_name, '([^/]*)$', 1), '^ADSERVER_[^_/]+_[0-9]{14}_REFERENCE\.tar\.gz$')
), d AS (
    SELECT *, ts = max(ts) OVER (PARTITION BY ts // 1000000) AS latest_of_day FROM s
)
SELECT reference_file_name, ts AS file_name_ts_integer FROM d
WHERE latest_of_day AND EXISTS (SELECT 1 FROM landing_files m WHERE m.object_name = d.object_name || '.tag')
ORDER BY ts, reference_file_name LIMIT 1
