-- uses: weekly_sales
WITH calendar AS (
    SELECT store_id, product_id,
           unnest(generate_series(min(week_start), DATE '2022-12-26', INTERVAL 7 DAY))::DATE AS week_start
    FROM weekly_sales
    WHERE weekly_sales.week_start >= DATE '2021-12-27'
    GROUP BY store_id, product_id
), dense AS (
    SELECT calendar.*, quantity_sum IS NOT NULL AS had_sale, coalesce(quantity_sum, 0)::DOUBLE AS quantity_sum
    FROM calendar LEFT JOIN weekly_sales USING (store_id, product_id, week_start)
)
SELECT *, lag(quantity_sum, 1, 0) OVER series AS lag_1, lag(quantity_sum, 2, 0) OVER series AS lag_2,
       lag(quantity_sum, 3, 0) OVER series AS lag_3, lag(quantity_sum, 4, 0) OVER series AS lag_4,
       if(count(*) OVER earlier = 4, avg(quantity_sum) OVER earlier, 0) AS rolling_mean_4,
       if(count(*) OVER earlier = 4, stddev_samp(quantity_sum) OVER earlier, 0) AS rolling_std_4
FROM dense
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY week_start),
       earlier AS (PARTITION BY store_id, product_id ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
