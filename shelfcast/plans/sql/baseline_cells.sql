-- Every cell with a baseline forecast, an actual or both.
-- uses: baseline_forecast, actual_cells
SELECT week, store_id, product_id, coalesce(quantity_sum, 0) AS sold, coalesce(quantity, 0) AS expected,
       quantity_sum IS NOT NULL AND quantity IS NOT NULL AS has_both
FROM baseline_forecast FULL JOIN actual_cells USING (week, store_id, product_id)
