-- The figures that close a run. An empty table gives a count of 0 and four nulls.
SELECT
    count(*) AS row_count,
    avg(calculated_rate) AS charge_avg,
    sum(calculated_rate) AS charge_sum,
    min(calculated_rate) AS charge_min,
    max(calculated_rate) AS charge_max
FROM {facts}
