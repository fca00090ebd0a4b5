-- uses: valid_sales
WITH statuses AS (
    SELECT coalesce(label, 'Unknown') AS status,
           coalesce(label IN ('Discontinued', 'Close Out', 'Clearing', 'Allocated'), false) AS excluded,
           count(DISTINCT produto) AS product_count, count(product_id) AS transaction_count,
           coalesce(sum(quantity), 0)::DECIMAL(28, 2) AS quantity,
           coalesce(sum(net_value), 0)::DECIMAL(28, 2) AS net_value
    FROM products LEFT JOIN valid_sales ON product_id = produto
    GROUP BY ALL
)
SELECT *, quantity::DOUBLE / nullif(sum(quantity) OVER (), 0) AS quantity_share FROM statuses
