-- Offers the batches one after another, carrying the list of the committed ones.
-- uses: batched
WITH RECURSIVE holdings AS (SELECT DISTINCT id, run_batch FROM batched),
rivals AS (
    SELECT a.run_batch, list(DISTINCT b.run_batch) AS earlier
    FROM holdings a JOIN holdings b ON a.id = b.id AND b.run_batch < a.run_batch
    GROUP BY a.run_batch
),
offers AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT
            run_batch, file_no, batch_start, count(*) AS rows_offered, sum(calculated_rate) AS offered_sum,
            bool_and(is_valid) AS all_valid, count(DISTINCT id) AS ids
        FROM batched
        GROUP BY ALL
    )
    LEFT JOIN rivals USING (run_batch)
),
turns AS (
    SELECT 0::BIGINT AS run_batch, '' AS outcome, []::BIGINT[] AS stored
    UNION ALL
    SELECT
        o.run_batch,
        CASE
            WHEN NOT all_valid THEN 'invalid_row'
            WHEN ids < rows_offered THEN 'repeated_id'
            WHEN list_has_any(stored, earlier) THEN 'already_stored'
            ELSE 'committed'
        END AS verdict,
        CASE WHEN verdict = 'committed' THEN list_append(stored, o.run_batch) ELSE stored END
    FROM turns t JOIN offers o ON o.run_batch = t.run_batch + 1
)
SELECT
    file_no, batch_start, outcome, rows_offered,
    CASE WHEN outcome = 'committed' THEN rows_offered ELSE 0 END AS rows_stored,
    CASE WHEN outcome = 'committed' THEN offered_sum ELSE 0 END AS stored_sum
FROM offers JOIN turns USING (run_batch)
