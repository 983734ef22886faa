-- Landed snapshot archives by stamp date, duplicates flagged (DuckDB).
WITH s AS (
    SELECT regexp_extract(object_name, '([^/]*)$', 1) AS reference_file_name FROM landing_files
    WHERE starts_with(object_name, 'reference/')
      AND regexp_full_match(regexp_extract(object_name, '([^/]*)$', 1), '^ADSERVER_[^_/]+_[0-9]{14}_REFERENCE\.tar\.gz$')
), t AS (
    SELECT reference_file_name,
           CAST(regexp_extract(reference_file_name, '_([0-9]{14})_', 1) AS BIGINT) AS file_name_ts_integer,
           CAST(try_strptime(regexp_extract(reference_file_name, '_([0-9]{14})_', 1), '%Y%m%d%H%M%S') AS DATE) AS file_name_date
    FROM s
)
SELECT reference_file_name, file_name_date, file_name_ts_integer,
       CASE WHEN file_name_ts_integer = max(file_name_ts_integer) OVER (PARTITION BY file_name_date) THEN 'N' ELSE 'Y' END
           AS duplicate_reference_ind, 'N' AS processed_flag
FROM t
