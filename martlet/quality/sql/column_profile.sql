-- uses: source_cells
SELECT table_name, column_name,
    count(row_pos) AS total_rows,
    count(row_pos) FILTER (raw_value IS NULL) AS null_values,
    count(*) FILTER (is_token) AS token_values,
    count(*) FILTER (NOT is_token AND value IS NULL) AS unreadable_values,
    count(value) AS valid_values,
    count(DISTINCT value) AS distinct_values
FROM (VALUES $source_columns) AS names (table_name, column_name)
LEFT JOIN source_cells USING (table_name, column_name)
GROUP BY ALL
