-- The products that are still replenished.
SELECT produto AS product_id, label AS status, categoria AS category, subcategoria AS subcategory, marca AS brand,
       fabricante AS manufacturer, tipos AS product_type
FROM products
WHERE label IS NULL OR label NOT IN ('Discontinued', 'Close Out', 'Clearing', 'Allocated')
