-- uses: source_cells
WITH unreadable AS (
    SELECT *,
        regexp_full_match(raw_value, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
            AS is_number,
        regexp_full_match(raw_value, '(?i)[[:space:]]*[+-]?inf(inity)?[[:space:]]*') AS is_infinite,
        regexp_full_match(raw_value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AS has_time_shape
    FROM source_cells
    WHERE NOT is_token AND value IS NULL
)
SELECT table_name, row_pos, column_name, raw_value,
    CASE
        WHEN regexp_matches(column_name, '_(date|timestamp|at)$')
            THEN if(has_time_shape, 'impossible_time', 'bad_time_format')
        WHEN column_name IN ('price', 'freight_value', 'payment_value')
            THEN if(is_number, 'amount_too_large', 'not_a_number')
        ELSE if(is_number OR is_infinite, 'unfit_integer', 'not_a_number')
    END AS reason
FROM unreadable
