-- uses: charge_report
SELECT
    unnest([1, 2, 3, 4, 5]) AS metric_no,
    unnest(['row_count', 'charge_avg', 'charge_sum', 'charge_min', 'charge_max']) AS metric,
    unnest([row_count::DOUBLE, charge_avg, charge_sum, charge_min, charge_max]) AS metric_value
FROM charge_report
