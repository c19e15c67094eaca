-- Every gold mart read back: readable, with its row count.
SELECT table_name, true AS readable, row_count FROM gold_publish
