-- uses: stream_weekly_sales, product_attributes, category_codes
WITH new_values AS (
    UNPIVOT (
        SELECT {'store_id': store_id, 'product_id': product_id, 'week_start': week_start} AS row_key,
               store_id::VARCHAR AS store_id, product_id::VARCHAR AS product_id,
               month(first_sale_date)::VARCHAR AS month, quarter(first_sale_date)::VARCHAR AS quarter,
               day(first_sale_date)::VARCHAR AS day_of_month, category, status, subcategory, brand, manufacturer,
               coalesce(premise, 'Desconhecido') AS premise, coalesce(categoria_pdv, 'Desconhecido') AS store_category
        FROM stream_weekly_sales JOIN product_attributes USING (product_id) LEFT JOIN stores ON pdv = store_id
    ) ON COLUMNS(* EXCLUDE row_key) INTO NAME feature VALUE value
)
SELECT row_key.store_id, row_key.product_id, row_key.week_start,
       max(code) FILTER (feature = 'store_id') AS store_id_code,
       max(code) FILTER (feature = 'product_id') AS product_id_code,
       max(code) FILTER (feature = 'month') AS month_code,
       max(code) FILTER (feature = 'quarter') AS quarter_code,
       max(code) FILTER (feature = 'day_of_month') AS day_of_month_code,
       max(code) FILTER (feature = 'category') AS category_code,
       max(code) FILTER (feature = 'status') AS status_code,
       max(code) FILTER (feature = 'subcategory') AS subcategory_code,
       max(code) FILTER (feature = 'brand') AS brand_code,
       max(code) FILTER (feature = 'manufacturer') AS manufacturer_code,
       max(code) FILTER (feature = 'premise') AS premise_code,
       max(code) FILTER (feature = 'store_category') AS store_category_code,
       (12 - count(code))::INT AS unseen_count
FROM new_values LEFT JOIN category_codes USING (feature, value)
GROUP BY ALL
