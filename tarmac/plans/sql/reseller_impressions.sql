-- Impressions of the reseller's campaigns on 2026-02-09 per campaign and agency (DuckDB).
{reseller_chain}
SELECT * FROM imps
