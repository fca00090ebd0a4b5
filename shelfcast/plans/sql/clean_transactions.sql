-- uses: valid_sales, sellable_products
SELECT * FROM valid_sales WHERE product_id IN (SELECT product_id FROM sellable_products)
