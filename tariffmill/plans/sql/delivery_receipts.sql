-- uses: parsed_lines, recover_locale_amounts
SELECT
    l.file_no, count(*) AS lines, count(*) - count(p.line_no) AS skipped_lines,
    count(p.line_no) - count(p.reason) AS records, count(p.reason) AS malformed_lines,
    count(r.line_no) AS recoverable_lines
FROM inbox_lines l
LEFT JOIN parsed_lines p ON p.file_no = l.file_no AND p.line_no = l.line_no
LEFT JOIN recover_locale_amounts r ON r.file_no = l.file_no AND r.line_no = l.line_no
GROUP BY l.file_no
