-- Ledger rows for opt-in bundles and their members (DuckDB).
WITH b AS (
    SELECT regexp_extract(object_name, '([^/]*)$', 1) AS bundle_name FROM landing_files
    WHERE starts_with(object_name, 'optin/') AND suffix(object_name, '_csv.zip')
), m AS (SELECT DISTINCT bundle_name, member_name FROM optin_lines WHERE bundle_name IN (SELECT bundle_name FROM b)),
c AS (SELECT bundle_name, coalesce(TRY_CAST(split_part(bundle_name, '_', 2) AS INTEGER), 0) AS customer_id FROM b)
SELECT c.bundle_name AS file_name, 'Y' AS outer_file_flag, 'N' AS processed_flag, c.customer_id,
       (SELECT count(*) FROM m WHERE m.bundle_name = c.bundle_name) AS member_count
FROM c
UNION ALL
SELECT m.bundle_name || '/' || m.member_name, 'N', 'N/A', c.customer_id, NULL
FROM m JOIN c ON c.bundle_name = m.bundle_name
