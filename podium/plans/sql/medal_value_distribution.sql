-- Rows per cleaned medal value in silver results; no medal shows as 'No Medal'.
SELECT coalesce(medal, 'No Medal') AS medal_label, count(*) AS row_count
FROM silver_results
GROUP BY ALL
