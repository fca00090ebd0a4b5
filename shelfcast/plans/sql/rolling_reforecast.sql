-- The recursion is that of moving_averages.
-- uses: weekly_sales, stream_feed_ingest, baseline_forecast
WITH RECURSIVE known AS (
    SELECT store_id, product_id, week_start, sum(quantity_sum) AS quantity_sum
    FROM (
        SELECT store_id, product_id, week_start, quantity_sum FROM weekly_sales
        UNION ALL
        SELECT store_id, product_id, date_trunc('week', txn_date)::DATE, quantity
        FROM stream_feed_ingest
        WHERE txn_date < DATE '2023-01-09' AND sent_at < TIMESTAMP '2023-01-09'
    )
    GROUP BY ALL
), steps AS (
    SELECT store_id, product_id, 1 AS week, list((quantity_sum * 100)::HUGEINT ORDER BY week_start DESC)[:4] AS recent
    FROM known
    GROUP BY store_id, product_id
    HAVING bool_or(month(week_start) >= 10 OR week_start = DATE '2023-01-02')
    UNION ALL
    SELECT store_id, product_id, week + 1,
           [100 * (total // unit + (2 * (total % unit) + (total // unit) % 2 > unit)::INT)] || recent[:3]
    FROM (SELECT *, list_sum(recent) AS total, 100 * len(recent) AS unit FROM steps WHERE week < 6)
)
SELECT store_id, product_id, DATE '2023-01-02' + 7 * (week - 1)::INT AS week_start,
       (recent[1] // 100)::BIGINT AS quantity, baseline_forecast.quantity AS previous_quantity
FROM steps LEFT JOIN baseline_forecast USING (week, store_id, product_id)
WHERE week > 1
