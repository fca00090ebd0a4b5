-- uses: active_pairs, product_attributes
WITH cells AS (SELECT unnest(range(1, 6)) AS week, store_id, product_id FROM active_pairs)
SELECT cells.*, DATE '2023-01-02' + 7 * (week - 1)::INT AS week_start,
       quarter(week_start)::INT AS quarter, month(week_start)::INT AS month,
       weekofyear(week_start)::INT AS week_of_year, day(week_start)::INT AS day_of_month,
       dayofyear(week_start)::INT AS day_of_year, status, category, subcategory, brand, manufacturer,
       coalesce(premise, 'Desconhecido') AS premise, coalesce(categoria_pdv, 'Desconhecido') AS store_category
FROM cells JOIN product_attributes USING (product_id) LEFT JOIN stores ON pdv = store_id
