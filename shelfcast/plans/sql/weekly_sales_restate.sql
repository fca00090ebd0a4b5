-- uses: weekly_sales_of_any_product, weekly_sales, product_catalog_upsert
WITH restated AS (
    SELECT *
    FROM weekly_sales_of_any_product
    WHERE product_id IN (
        SELECT product_id
        FROM product_catalog_upsert
        WHERE status IS NULL OR status NOT IN ('Discontinued', 'Close Out', 'Clearing', 'Allocated')
    )
)
SELECT store_id, product_id, week_start, change, quantity_sum, net_value_sum, discount_sum, first_sale_date
FROM (
    SELECT *, 'deleted' AS change FROM (FROM weekly_sales EXCEPT FROM restated)
    UNION ALL
    SELECT *, 'inserted' FROM (FROM restated EXCEPT FROM weekly_sales)
)
