-- uses: parsed_lines
SELECT file_no, line_no, id, anio, destino, estrato, consumo FROM parsed_lines WHERE reason IS NULL
