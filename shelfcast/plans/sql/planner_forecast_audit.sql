-- uses: planner_entry_faults, planner_forecast_upsert
WITH entries AS (
    SELECT planner, count(*) AS entry_count, count(*) FILTER (fault = 'bad_key') AS bad_key,
           count(*) FILTER (fault = 'bad_week') AS bad_week, count(*) FILTER (fault = 'bad_quantity') AS bad_quantity
    FROM planner_entry_faults
    GROUP BY ALL
), pairs AS (
    SELECT planner, count(*) AS weeks, count(*) FILTER (quantity = 0) AS zeros
    FROM planner_forecast_upsert
    GROUP BY planner, store_id, product_id
), planners AS (
    SELECT entries.*, coalesce(sum(weeks), 0)::BIGINT AS current_rows, coalesce(sum(zeros), 0)::BIGINT AS zero_rows,
           count(*) FILTER (weeks < 5) AS incomplete_pairs
    FROM entries LEFT JOIN pairs USING (planner)
    GROUP BY ALL
)
SELECT planner, entry_count, bad_key, bad_week, bad_quantity,
       entry_count - bad_key - bad_week - bad_quantity - current_rows AS superseded,
       current_rows, zero_rows, incomplete_pairs,
       CASE WHEN current_rows <= 1500000 THEN 'within'
            WHEN current_rows - zero_rows <= 1500000 THEN 'zeros_dropped'
            ELSE 'over'
       END AS limit_status
FROM planners
