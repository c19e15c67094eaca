-- Row counts of every table the refresh touches, by layer.
SELECT 'bronze' AS layer, table_name, row_count FROM bronze_validation
UNION ALL SELECT 'silver', table_name, row_count FROM silver_publish
UNION ALL SELECT 'gold', table_name, row_count FROM gold_publish
