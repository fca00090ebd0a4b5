-- uses: weekly_sales
WITH weeks AS (
    SELECT *, week_start - 7 * (row_number() OVER series)::INT AS island,
           (week_start - lag(week_start) OVER series) // 7 - 1 AS gap
    FROM weekly_sales
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY week_start)
)
SELECT store_id, product_id, count(*) AS sales_weeks, min(week_start) AS first_week, max(week_start) AS last_week,
       max(run) AS longest_run, coalesce(max(gap), 0) AS longest_gap,
       (DATE '2022-12-26' - max(week_start)) // 7 AS idle_weeks, avg(quantity_sum) AS mean_quantity,
       median(quantity_sum::DOUBLE) AS median_quantity, stddev_samp(quantity_sum) AS std_quantity
FROM (SELECT *, count(*) OVER (PARTITION BY store_id, product_id, island) AS run FROM weeks)
GROUP BY store_id, product_id
