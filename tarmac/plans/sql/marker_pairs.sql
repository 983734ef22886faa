-- Bundles paired with their markers (DuckDB).
WITH data AS (
    SELECT substr(object_name, 11) AS bundle_name, 'snapshot' AS bundle_kind FROM landing_files
    WHERE starts_with(object_name, 'reference/') AND suffix(object_name, '.tar.gz')
    UNION ALL
    SELECT substr(object_name, 7), 'optin' FROM landing_files
    WHERE starts_with(object_name, 'optin/') AND suffix(object_name, '.zip')
), marker AS (
    SELECT substr(object_name, 11, length(object_name) - 14) AS bundle_name, 'snapshot' AS bundle_kind FROM landing_files
    WHERE starts_with(object_name, 'reference/') AND suffix(object_name, '.tar.gz.tag')
    UNION ALL
    SELECT substr(object_name, 7, length(object_name) - 11), 'optin' FROM landing_files
    WHERE starts_with(object_name, 'optin/') AND suffix(object_name, '.zip.done')
)
SELECT coalesce(d.bundle_name, m.bundle_name) AS bundle_name, coalesce(d.bundle_kind, m.bundle_kind) AS bundle_kind,
       CASE WHEN d.bundle_name IS NOT NULL AND m.bundle_name IS NOT NULL THEN 'ready'
            WHEN d.bundle_name IS NOT NULL THEN 'marker_missing' ELSE 'data_missing' END AS status
FROM data d FULL OUTER JOIN marker m ON d.bundle_name = m.bundle_name AND d.bundle_kind = m.bundle_kind
