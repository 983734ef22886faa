-- Existing files of the current deliveries of 2026-02-04 (DuckDB).
{manifest_names}
SELECT member_id, feed, transaction_hour, manifest_name, file_path FROM listed
WHERE duplicate_manifest_ind = 'N' AND transaction_dt = DATE '2026-02-04'
  AND file_path IN (SELECT object_name FROM landing_files)
