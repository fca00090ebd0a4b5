-- uses: baseline_forecast, planner_forecast_upsert
SELECT week, store_id, product_id, coalesce(desk.quantity, baseline.quantity) AS quantity,
       baseline.quantity AS baseline_quantity,
       CASE WHEN desk.quantity IS NULL THEN 'unchanged'
            WHEN baseline.quantity IS NULL THEN 'inserted'
            ELSE 'updated'
       END AS change
FROM baseline_forecast AS baseline
FULL JOIN (FROM planner_forecast_upsert WHERE planner = 'supply_desk') AS desk USING (week, store_id, product_id)
