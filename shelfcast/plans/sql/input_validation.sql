-- uses: valid_sales
WITH register_keys AS (
    SELECT 'products' AS table_name, produto AS key, count(*) OVER (PARTITION BY produto) AS copies FROM products
    UNION ALL
    SELECT 'stores', pdv, count(*) OVER (PARTITION BY pdv) FROM stores
), register_counts AS (
    SELECT table_name, count(copies) AS total_rows, count(copies) - count(key) AS null_key,
           count(key) FILTER (copies > 1) AS repeated_key
    FROM (VALUES ('products'), ('stores')) AS registers(table_name) LEFT JOIN register_keys USING (table_name)
    GROUP BY ALL
), transaction_counts AS (
    SELECT 'pos_transactions' AS table_name, count(*) AS total_rows,
           count(*) - count(internal_store_id) AS null_store,
           count(*) - count(internal_product_id) AS null_product,
           count(*) - count(transaction_date) AS null_date,
           count(internal_store_id) FILTER (NOT EXISTS (FROM stores WHERE pdv = internal_store_id)) AS unknown_store,
           count(internal_product_id) FILTER (NOT EXISTS (FROM products WHERE produto = internal_product_id))
               AS unknown_product,
           count(*) FILTER (year(transaction_date) <> 2022) AS date_outside_2022,
           count(*) - (SELECT count(*) FROM valid_sales) AS invalid_measures
    FROM pos_transactions
)
SELECT table_name, check_name, total_rows, bad_rows
FROM (UNPIVOT register_counts ON null_key, repeated_key INTO NAME check_name VALUE bad_rows)
UNION ALL
SELECT table_name, check_name, total_rows, bad_rows
FROM (UNPIVOT transaction_counts ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE bad_rows)
