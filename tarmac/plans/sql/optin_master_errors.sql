-- Failed master checks of accepted rows (DuckDB).
{optin_chain}
SELECT * FROM master_errs
