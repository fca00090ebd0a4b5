-- uses: weekly_sales_with_lags, product_attributes
SELECT store_id, product_id, week_start,
       quantity_sum::DOUBLE AS quantity_sum, net_value_sum::DOUBLE AS net_value_sum,
       discount_sum::DOUBLE AS discount_sum, first_sale_date,
       year(first_sale_date)::INT AS year, quarter(first_sale_date)::INT AS quarter,
       month(first_sale_date)::INT AS month, weekofyear(first_sale_date)::INT AS week_of_year,
       day(first_sale_date)::INT AS day_of_month, dayofyear(first_sale_date)::INT AS day_of_year,
       coalesce(COLUMNS('^q([1-4])$'), 0)::DOUBLE AS 'lag_\1',
       coalesce((q1 + q2 + q3 + q4)::DOUBLE / 4, 0) AS rolling_mean_4,
       if(q4 IS NULL, 0, list_stddev_samp([q1, q2, q3, q4])) AS rolling_std_4,
       status, category, subcategory, brand, manufacturer,
       coalesce(premise, 'Desconhecido') AS premise, coalesce(categoria_pdv, 'Desconhecido') AS store_category
FROM weekly_sales_with_lags
JOIN product_attributes USING (product_id)
LEFT JOIN stores ON pdv = store_id
