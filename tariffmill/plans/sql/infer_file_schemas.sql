-- uses: split_lines
WITH cells AS (
    SELECT
        file_no, generate_subscripts(headings, 1)::INTEGER AS column_no, unnest(headings) AS column_name,
        nullif(unnest(CASE WHEN NOT is_header AND len(fields) = len(headings) THEN fields END), '') AS cell
    FROM split_lines
),
tested AS (
    SELECT
        *,
        regexp_full_match(cell, ' *[+-]?\d+ *') AS is_whole,
        regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_number
    FROM cells
),
inferred AS (
    SELECT
        file_no, column_no, column_name, count(cell) AS filled,
        CASE filled
            WHEN 0 THEN 'string'
            WHEN count(TRY_CAST(cell AS INTEGER)) FILTER (is_whole) THEN 'int'
            WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (is_whole) THEN 'bigint'
            WHEN count(*) FILTER (is_number AND isfinite(TRY_CAST(cell AS DOUBLE))) THEN 'double'
            ELSE 'string'
        END AS inferred_type
    FROM tested
    GROUP BY file_no, column_no, column_name
)
SELECT
    *,
    CASE
        WHEN lower(column_name) IN ('año', 'estrato') THEN filled = 0 OR inferred_type = 'int'
        WHEN lower(column_name) = 'consumo' THEN filled = 0 OR inferred_type <> 'string'
        ELSE lower(column_name) IN ('id', 'destino')
    END AS fits
FROM inferred
