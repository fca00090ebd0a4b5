-- uses: baseline_cells
SELECT week, store_id, sum(sold)::DECIMAL(28, 2) AS actual, sum(expected)::BIGINT AS forecast,
       sum(abs(sold - expected))::DECIMAL(28, 2) AS abs_error, abs_error::DOUBLE / (actual::DOUBLE + 1e-9) AS wmape
FROM baseline_cells
GROUP BY week, store_id
