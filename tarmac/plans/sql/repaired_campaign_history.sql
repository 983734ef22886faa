-- Campaign versions with one-snapshot gaps of unchanged rows repaired (DuckDB).
{campaign_chain}
SELECT * FROM repaired
