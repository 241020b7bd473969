-- uses: star_growth
SELECT run_no, table_name,
    if(run_no = 1, early_rows, all_rows) AS rows_offered,
    CASE run_no WHEN 1 THEN early_rows WHEN 2 THEN all_rows - early_rows ELSE 0 END AS rows_inserted,
    if(run_no = 1, 0, differing_rows) AS rows_differing,
    if(run_no = 1, early_rows, all_rows) AS rows_stored
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM star_growth)
