-- uses: parsed_lines
WITH spanish AS (
    SELECT
        file_no, line_no, id, anio, destino, estrato,
        TRY_CAST(replace(replace(amount_text, '.', ''), ',', '.') AS DOUBLE) AS consumo
    FROM parsed_lines
    WHERE reason = 'bad_amount' AND regexp_full_match(amount_text, ' *-?(\d+|\d{1,3}(\.\d{3})+)(,\d+)? *')
)
SELECT * FROM spanish WHERE isfinite(consumo)
