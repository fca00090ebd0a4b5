-- Each feature row's twelve categorical values as text, one per row.
-- uses: feature_table
UNPIVOT (
    SELECT {'store_id': store_id, 'product_id': product_id, 'week_start': week_start} AS row_key,
           COLUMNS('^(store_id|product_id|month|quarter|day_of_month)$')::VARCHAR,
           category, status, subcategory, brand, manufacturer, premise, store_category
    FROM feature_table
) ON COLUMNS(* EXCLUDE row_key) INTO NAME feature VALUE value
