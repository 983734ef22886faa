-- Last action per agency, vendor type and vendor (DuckDB).
{optin_chain}
SELECT * FROM state
