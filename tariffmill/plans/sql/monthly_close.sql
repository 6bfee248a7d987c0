-- The facts that stand at the end of each month are worked out anew, and compared with those of the month before.
-- uses: priced
WITH valid AS (
    SELECT *, date_trunc('month', received_at)::DATE AS received
    FROM priced
    WHERE length(id) <= 255 AND sector_id IS NOT NULL AND rate IS NOT NULL AND calculated_rate IS NOT NULL
),
months AS (
    SELECT received AS close_month, lead(received) OVER (ORDER BY received) AS next_month
    FROM (SELECT DISTINCT received FROM valid)
),
standing AS (
    SELECT close_month, next_month, file_no, line_no, charge_year, calculated_rate
    FROM months JOIN valid ON received <= close_month
    QUALIFY row_number() OVER (PARTITION BY close_month, id ORDER BY file_no DESC, line_no DESC, rate, calculated_rate) = 1
),
compared AS (
    SELECT
        coalesce(now.close_month, earlier.next_month) AS close_month,
        coalesce(now.charge_year, earlier.charge_year) AS charge_year,
        CASE WHEN earlier.file_no IS NULL THEN now.calculated_rate END AS posted,
        CASE WHEN now.file_no IS NULL THEN earlier.calculated_rate END AS reversed,
        now.calculated_rate AS closing
    FROM standing AS now
    FULL JOIN (FROM standing WHERE next_month IS NOT NULL) AS earlier
        ON (earlier.next_month, earlier.file_no, earlier.line_no) = (now.close_month, now.file_no, now.line_no)
)
SELECT
    close_month, charge_year,
    count(posted) AS posted_rows, coalesce(sum(posted), 0) AS posted_sum,
    count(reversed) AS reversed_rows, coalesce(sum(reversed), 0) AS reversed_sum,
    count(closing) AS closing_rows, coalesce(sum(closing), 0) AS closing_sum
FROM compared
GROUP BY close_month, charge_year
HAVING posted_rows + reversed_rows > 0
