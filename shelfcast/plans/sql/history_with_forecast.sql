-- uses: weekly_sales, baseline_forecast
WITH combined AS (
    SELECT store_id, product_id, week_start, false AS is_forecast, quantity_sum, net_value_sum, discount_sum
    FROM weekly_sales
    UNION ALL
    SELECT store_id, product_id, DATE '2023-01-02' + 7 * (week - 1)::INT, true, quantity, NULL, NULL
    FROM baseline_forecast
)
SELECT *, lag(quantity_sum::DOUBLE, 1, 0) OVER series AS lag_1, lag(quantity_sum::DOUBLE, 2, 0) OVER series AS lag_2,
       lag(quantity_sum::DOUBLE, 3, 0) OVER series AS lag_3, lag(quantity_sum::DOUBLE, 4, 0) OVER series AS lag_4,
       if(count(*) OVER earlier = 4, avg(quantity_sum) OVER earlier, 0) AS rolling_mean_4,
       if(count(*) OVER earlier = 4, stddev_samp(quantity_sum) OVER earlier, 0) AS rolling_std_4
FROM combined
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY week_start),
       earlier AS (PARTITION BY store_id, product_id ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
