-- uses: weekly_sales_of_any_product, sellable_products
SELECT * FROM weekly_sales_of_any_product WHERE product_id IN (SELECT product_id FROM sellable_products)
