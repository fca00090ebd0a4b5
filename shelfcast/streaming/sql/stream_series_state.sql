-- uses: weekly_sales_merge
WITH pairs AS (
    SELECT store_id, product_id, max(week_start) AS last_week,
           list(quantity_sum::DOUBLE ORDER BY week_start DESC)[:4] AS recent
    FROM weekly_sales_merge
    GROUP BY store_id, product_id
)
SELECT store_id, product_id, last_week, len(recent)::INT AS values_held,
       recent[1] AS lag_1, coalesce(recent[2], 0) AS lag_2, coalesce(recent[3], 0) AS lag_3,
       coalesce(recent[4], 0) AS lag_4,
       if(values_held = 4, list_avg(recent), 0) AS rolling_mean_4,
       if(values_held = 4, list_stddev_samp(recent), 0) AS rolling_std_4
FROM pairs
