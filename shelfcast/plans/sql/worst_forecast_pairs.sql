-- uses: baseline_cells, product_attributes
WITH pairs AS (
    SELECT category, store_id, product_id, sum(sold)::DECIMAL(28, 2) AS actual, sum(expected)::BIGINT AS forecast,
           sum(abs(sold - expected))::DECIMAL(28, 2) AS abs_error
    FROM baseline_cells JOIN product_attributes USING (product_id)
    GROUP BY ALL
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY abs_error DESC, store_id, product_id))::INT AS error_rank,
       store_id, product_id, actual, forecast, abs_error,
       abs_error::DOUBLE / sum(abs_error) OVER (PARTITION BY category) AS error_share
FROM pairs
WHERE abs_error > 0
QUALIFY error_rank <= 20
