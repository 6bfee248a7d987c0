-- Ids that cut the fact table into ranges of equal size, in the database's own order of text.
SELECT "ID", "PLACE"
FROM (
    SELECT "ID", ROW_NUMBER() OVER () AS "PLACE" FROM (SELECT "ID" FROM {facts} ORDER BY "ID") AS sorted
) AS numbered
WHERE MOD("PLACE", {range_rows}) = 0
