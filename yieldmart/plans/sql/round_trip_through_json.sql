SELECT 'pool_snapshots' AS source_table, * FROM pool_snapshots
UNION ALL BY NAME
SELECT 'protocols' AS source_table, * FROM protocols
UNION ALL BY NAME
SELECT 'load_log' AS source_table, * FROM load_log
