-- uses: clean_transactions, sellable_products
SELECT clean_transactions.*,
       coalesce(status, 'Unknown') AS status,
       coalesce(COLUMNS('^(category|subcategory|brand|manufacturer|product_type|premise)$'), 'Desconhecido') AS '\1',
       coalesce(categoria_pdv, 'Desconhecido') AS store_category
FROM clean_transactions
JOIN sellable_products USING (product_id)
LEFT JOIN stores ON pdv = store_id
