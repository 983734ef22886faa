-- Every field error of every data row of members with a valid header (DuckDB).
{optin_chain}
SELECT * FROM row_errs
