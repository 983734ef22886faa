-- Per request and carrier: options, lowest fare, fare index (DuckDB).
{shopping_day}
SELECT * FROM summary
