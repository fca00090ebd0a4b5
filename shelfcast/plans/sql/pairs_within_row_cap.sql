-- uses: baseline_forecast
WITH pairs AS (
    SELECT store_id, product_id, count(*) AS forecast_rows, sum(quantity)::BIGINT AS quantity
    FROM baseline_forecast
    WHERE quantity > 0
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS volume_rank, (sum(forecast_rows) OVER ranking)::BIGINT AS running_rows,
       sum(quantity) OVER ranking / sum(quantity) OVER () AS running_share, running_rows <= 1500000 AS kept
FROM pairs
WINDOW ranking AS (ORDER BY quantity DESC, store_id, product_id)
