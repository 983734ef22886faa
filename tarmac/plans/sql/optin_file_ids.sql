-- File ids of accepted members (DuckDB).
{optin_chain}
SELECT * FROM ids
