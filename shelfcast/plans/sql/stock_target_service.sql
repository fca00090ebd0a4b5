-- uses: stock_targets, actual_cells, product_attributes
WITH pairs AS (
    SELECT category, store_id, product_id, target, coalesce(sum(quantity_sum), 0) AS wanted
    FROM stock_targets JOIN product_attributes USING (product_id) LEFT JOIN actual_cells USING (store_id, product_id)
    GROUP BY ALL
)
SELECT category, count(*) AS pair_count, count(*) FILTER (wanted > target) AS stockouts, sum(target)::BIGINT AS stocked,
       sum(wanted)::DECIMAL(28, 2) AS demand, sum(least(wanted, target))::DECIMAL(28, 2) AS served,
       served::DOUBLE / nullif(demand, 0) AS fill_rate
FROM pairs
GROUP BY category
