-- uses: star_growth
SELECT phase, table_name,
    if(phase = 'restarted', all_rows, early_rows) AS visible_rows,
    visible_rows AS visible_keys
FROM (SELECT *, unnest(['before', 'stopped', 'restarted']) AS phase FROM star_growth)
