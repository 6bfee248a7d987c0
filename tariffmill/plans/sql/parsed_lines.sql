-- The lines below the headers with their cells by name and the reason, if any, why they are malformed.
-- uses: split_lines
WITH cells AS (
    SELECT
        *,
        [lower(heading) FOR heading IN headings] AS names,
        nullif(fields[list_position(names, 'id')], '') AS id,
        nullif(fields[list_position(names, 'año')], '') AS year_text,
        nullif(fields[list_position(names, 'destino')], '') AS destino,
        nullif(fields[list_position(names, 'estrato')], '') AS stratum_text,
        nullif(fields[list_position(names, 'consumo')], '') AS amount_text
    FROM split_lines
    WHERE NOT is_header
)
SELECT
    *,
    CASE WHEN regexp_full_match(year_text, ' *[+-]?\d+ *') THEN TRY_CAST(year_text AS INTEGER) END AS anio,
    CASE WHEN regexp_full_match(stratum_text, ' *[+-]?\d+ *') THEN TRY_CAST(stratum_text AS INTEGER) END AS estrato,
    CASE
        WHEN regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(amount_text AS DOUBLE))
        THEN TRY_CAST(amount_text AS DOUBLE)
    END AS consumo,
    CASE
        WHEN list_sort(names) IS DISTINCT FROM ['año', 'consumo', 'destino', 'estrato', 'id'] THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM 5 THEN 'bad_fields'
        WHEN year_text IS NOT NULL AND anio IS NULL THEN 'bad_year'
        WHEN stratum_text IS NOT NULL AND estrato IS NULL THEN 'bad_stratum'
        WHEN amount_text IS NOT NULL AND consumo IS NULL THEN 'bad_amount'
    END AS reason
FROM cells
