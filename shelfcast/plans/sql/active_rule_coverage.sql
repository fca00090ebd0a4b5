-- uses: weekly_sales, active_pairs, actual_cells
WITH picked AS (
    SELECT 'fourth_quarter' AS rule, store_id, product_id FROM active_pairs
    UNION
    SELECT 'last_' || weeks, store_id, product_id
    FROM (SELECT *, unnest([4, 8, 13, 26, 52]) AS weeks FROM weekly_sales)
    WHERE week_start >= DATE '2023-01-02' - 7 * weeks
), sold AS (
    SELECT store_id, product_id, sum(quantity_sum) AS actual FROM actual_cells GROUP BY ALL
)
SELECT rule, count(store_id) AS pair_count, 5 * pair_count > 1500000 AS over_limit, count(actual) AS sold_pairs,
       (SELECT count(*) FROM sold) - sold_pairs AS missed_pairs,
       coalesce(sum(actual), 0)::DECIMAL(28, 2) AS covered_quantity,
       covered_quantity::DOUBLE / (SELECT nullif(sum(actual), 0) FROM sold) AS covered_share
FROM unnest(['fourth_quarter', 'last_4', 'last_8', 'last_13', 'last_26', 'last_52']) AS rules(rule)
LEFT JOIN picked USING (rule)
LEFT JOIN sold USING (store_id, product_id)
GROUP BY rule
