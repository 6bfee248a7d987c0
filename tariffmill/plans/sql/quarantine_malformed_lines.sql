-- uses: parsed_lines
SELECT file_no, line_no, line_text, reason FROM parsed_lines WHERE reason IS NOT NULL
