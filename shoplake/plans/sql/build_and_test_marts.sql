-- uses: daily_retail_run, run_schema_tests
SELECT 'model' AS node_type, output_name AS node_name, row_count, 'success' AS status
FROM daily_retail_run
WHERE layer IN ('staging', 'mart')
UNION ALL
SELECT 'test', constraint_type || '_' || column_name, failures, if(passed, 'pass', 'fail')
FROM run_schema_tests
