-- uses: weekly_sales, stream_weekly_sales
SELECT store_id, product_id, week_start, sum(COLUMNS('^(.*_sum)$'))::DECIMAL(28, 2) AS '\1',
       min(first_sale_date) AS first_sale_date,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN count(line_count) = 1 THEN 'inserted' ELSE 'unchanged' END AS change
FROM (FROM weekly_sales UNION ALL BY NAME FROM stream_weekly_sales)
GROUP BY store_id, product_id, week_start
