-- One row per listed data file of every manifest (DuckDB).
{manifest_names}
SELECT manifest_name, feed, member_id, file_path FROM listed WHERE file_path IS NOT NULL
