-- The reseller extract rows with the file name (DuckDB).
{reseller_chain}
SELECT i.transaction_dt, rc.insertion_order_cd, rc.insertion_order_name, i.campaign_id, rc.campaign_name, i.pcc,
       a.agency_name, a.country_cd, a.region_cd, i.impressions, i.clicks, 'PCC_IMPRESSIONS_20260211-0300' AS file_name
FROM imps i LEFT JOIN rc ON rc.campaign_id = i.campaign_id LEFT JOIN agency a ON a.pcc = i.pcc
