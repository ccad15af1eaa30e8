-- uses: table_row_counts
SELECT t.table_name, row_count, count(*)::INT AS column_count
FROM table_row_counts t JOIN information_schema.columns c ON c.table_name = 'raw_' || t.table_name
GROUP BY ALL
