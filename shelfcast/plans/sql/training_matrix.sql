-- uses: feature_table, categorical_values, category_codes
WITH coded AS (
    SELECT row_key.store_id, row_key.product_id, row_key.week_start,
           list(code::DOUBLE ORDER BY list_position(
               ['store_id', 'product_id', 'month', 'quarter', 'day_of_month', 'category', 'status', 'subcategory',
                'brand', 'manufacturer', 'premise', 'store_category'], feature)) AS codes
    FROM categorical_values JOIN category_codes USING (feature, value)
    GROUP BY ALL
)
SELECT store_id, product_id, week_start, quantity_sum AS label,
       codes || [week_of_year, day_of_year, lag_1, lag_2, lag_3, lag_4, rolling_mean_4, rolling_std_4] AS features
FROM feature_table JOIN coded USING (store_id, product_id, week_start)
