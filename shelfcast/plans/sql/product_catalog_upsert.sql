SELECT produto AS product_id, label AS status, categoria AS category, subcategoria AS subcategory, marca AS brand,
       fabricante AS manufacturer, tipos AS product_type, descricao AS description,
       CASE WHEN changed_at IS NULL THEN 'unchanged'
            WHEN produto IN (SELECT produto FROM products) THEN 'updated'
            ELSE 'inserted'
       END AS change,
       changed_at
FROM (FROM products UNION ALL BY NAME FROM product_updates)
WHERE produto IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY produto ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
