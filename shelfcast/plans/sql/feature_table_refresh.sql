-- uses: weekly_sales_merge, feature_table
WITH lagged AS (
    SELECT *, lag(quantity_sum, 1) OVER series AS q1, lag(quantity_sum, 2) OVER series AS q2,
           lag(quantity_sum, 3) OVER series AS q3, lag(quantity_sum, 4) OVER series AS q4
    FROM weekly_sales_merge
    WINDOW series AS (PARTITION BY store_id, product_id ORDER BY week_start)
), fresh AS (
    SELECT store_id, product_id, week_start, if(change = 'unchanged', 'shifted', change) AS change, first_sale_date,
           quantity_sum::DOUBLE AS quantity_sum, coalesce(COLUMNS('^q([1-4])$'), 0)::DOUBLE AS 'lag_\1',
           coalesce((q1 + q2 + q3 + q4)::DOUBLE / 4, 0) AS rolling_mean_4,
           if(q4 IS NULL, 0, list_stddev_samp([q1, q2, q3, q4])) AS rolling_std_4
    FROM lagged
)
SELECT fresh.*
FROM fresh LEFT JOIN feature_table AS stale USING (store_id, product_id, week_start)
WHERE change <> 'shifted'
   OR (fresh.lag_1, fresh.lag_2, fresh.lag_3, fresh.lag_4, fresh.rolling_mean_4)
      <> (stale.lag_1, stale.lag_2, stale.lag_3, stale.lag_4, stale.rolling_mean_4)
