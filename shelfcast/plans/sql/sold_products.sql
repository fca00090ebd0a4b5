-- uses: sellable_products
SELECT product_id, coalesce(status, 'Unknown') AS status, category, subcategory, brand, manufacturer, product_type,
       count(*) AS transaction_count
FROM sellable_products JOIN pos_transactions ON internal_product_id = product_id
GROUP BY ALL
