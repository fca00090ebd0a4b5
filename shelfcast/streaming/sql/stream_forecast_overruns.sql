-- uses: stream_feed_ingest, baseline_forecast
WITH lines AS (
    SELECT *, floor((txn_date - DATE '2023-01-02') / 7)::BIGINT + 1 AS week FROM stream_feed_ingest
), running AS (
    SELECT week, store_id, product_id, baseline_forecast.quantity AS forecast, line_id, sent_at,
           (sum(lines.quantity) OVER (PARTITION BY week, store_id, product_id ORDER BY sent_at, line_id))
               ::DECIMAL(28, 2) AS sold_so_far
    FROM lines JOIN baseline_forecast USING (week, store_id, product_id)
)
SELECT *
FROM running
WHERE sold_so_far > forecast
QUALIFY row_number() OVER (PARTITION BY week, store_id, product_id ORDER BY sent_at, line_id) = 1
