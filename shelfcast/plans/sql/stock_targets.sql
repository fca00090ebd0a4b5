-- 1.6448536269514722 is the 0.95 quantile of the standard normal distribution.
-- uses: weekly_sales
WITH pairs AS (
    SELECT store_id, product_id, list_resize(list(quantity_sum::DOUBLE), 13, 0) AS weeks
    FROM weekly_sales
    WHERE week_start >= DATE '2022-10-03'
    GROUP BY store_id, product_id
)
SELECT store_id, product_id, list_avg(weeks) AS weekly_mean, list_stddev_samp(weeks) AS weekly_std,
       1.6448536269514722 * weekly_std * sqrt(5) AS safety_stock,
       ceil(round(5 * weekly_mean + safety_stock, 6))::BIGINT AS target
FROM pairs
