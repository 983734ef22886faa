-- Per member its error count and status (DuckDB).
{optin_chain}
SELECT file_name, error_count, CASE WHEN error_count > 0 THEN 'rejected' ELSE 'accepted' END AS status FROM status
