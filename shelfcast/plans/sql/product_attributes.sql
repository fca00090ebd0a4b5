-- The attributes of sellable products, with a placeholder for missing ones.
-- uses: sellable_products
SELECT product_id, coalesce(COLUMNS('^(status|category|subcategory|brand|manufacturer)$'), 'Desconhecido') AS '\1'
FROM sellable_products
