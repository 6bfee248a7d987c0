-- uses: semicolon_lines as split_lines, parsed_lines, recover_locale_amounts
SELECT
    file_no, line_no, id, anio, destino, estrato,
    if(regexp_full_match(amount_text, ' *-?\d{1,3}\.\d{3} *'), replace(amount_text, '.', '')::DOUBLE, consumo)
        AS consumo
FROM parsed_lines
WHERE reason IS NULL
UNION ALL
SELECT * FROM recover_locale_amounts
