-- uses: planner_forecast_upsert, actual_cells
WITH expected_of_each AS (
    SELECT *, unnest((SELECT list(DISTINCT planner) FROM planner_forecast_upsert)) AS planner FROM actual_cells
), planners AS (
    SELECT planner, coalesce(sum(quantity_sum), 0)::DECIMAL(28, 2) AS actual, sum(quantity)::BIGINT AS forecast,
           sum(abs(coalesce(quantity_sum, 0) - coalesce(quantity, 0)))::DECIMAL(28, 2) AS abs_error
    FROM planner_forecast_upsert FULL JOIN expected_of_each USING (planner, week, store_id, product_id)
    GROUP BY planner
)
SELECT *, abs_error::DOUBLE / (actual::DOUBLE + 1e-9) AS wmape, (rank() OVER (ORDER BY abs_error))::INT AS place,
       abs_error < (SELECT abs_error FROM planners WHERE planner = 'house_baseline') AS beats_baseline
FROM planners
