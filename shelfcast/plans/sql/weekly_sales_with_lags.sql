-- Each sales week with the exact quantities of the pair's four previous rows, null where there is none.
-- uses: weekly_sales
SELECT *, lag(quantity_sum, 1) OVER series AS q1, lag(quantity_sum, 2) OVER series AS q2,
       lag(quantity_sum, 3) OVER series AS q3, lag(quantity_sum, 4) OVER series AS q4
FROM weekly_sales
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY week_start)
