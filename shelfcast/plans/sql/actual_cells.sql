-- What the feed reports for each cell of the horizon.
-- uses: stream_weekly_sales
SELECT (week_start - DATE '2023-01-02') // 7 + 1 AS week, store_id, product_id, quantity_sum
FROM stream_weekly_sales
WHERE week_start BETWEEN DATE '2023-01-02' AND DATE '2023-01-30'
