-- Valid rules expanded per agency (DuckDB).
{optin_chain}
SELECT * FROM applied
