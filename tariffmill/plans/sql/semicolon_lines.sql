-- The non-blank lines split at semicolons, with the fields of their file's header.
WITH contents AS (
    SELECT *, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS content FROM inbox_lines
),
fielded AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(content || ';', '(("([^"]|"")*"|[^";]*);)+') THEN [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(content || ';', '("([^"]|"")*"|[^";]*);', 1)
        ] END AS fields
    FROM contents
    WHERE trim(content, ' ') <> ''
)
SELECT *, content = first_value(content) OVER file AS is_header, first_value(fields) OVER file AS headings
FROM fielded
WINDOW file AS (PARTITION BY file_no ORDER BY line_no)
