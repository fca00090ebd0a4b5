-- uses: weekly_sales
SELECT store_id, product_id, count(*) AS active_weeks, max(week_start) AS last_active_week
FROM weekly_sales
WHERE month(week_start) >= 10
GROUP BY ALL
