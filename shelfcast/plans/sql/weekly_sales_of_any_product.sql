-- The weekly history before products are filtered by their status.
-- uses: valid_sales
SELECT store_id, product_id, date_trunc('week', txn_date)::DATE AS week_start,
       sum(quantity)::DECIMAL(28, 2) AS quantity_sum,
       sum(net_value)::DECIMAL(28, 2) AS net_value_sum,
       sum(discount)::DECIMAL(28, 2) AS discount_sum,
       min(txn_date) AS first_sale_date
FROM valid_sales
WHERE store_id IS NOT NULL AND txn_date < DATE '2023-01-02'
GROUP BY ALL
