WITH per_column AS (
    SELECT 'pos_transactions' AS table_name, *
    FROM (SELECT list(COLUMNS(* EXCLUDE (transaction_date, reference_date))::DOUBLE) FROM pos_transactions)
    UNPIVOT INCLUDE NULLS (numbers FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'products', 'produto', list(produto) FROM products
    UNION ALL SELECT 'stores', 'pdv', list(pdv) FROM stores
    UNION ALL SELECT 'stores', 'zipcode', list(zipcode) FROM stores
), ranges AS (
    SELECT table_name, column_name, list_min([x FOR x IN numbers IF NOT isnan(x)]) AS min_value,
           list_max([x FOR x IN numbers IF NOT isnan(x)]) AS max_value
    FROM per_column
)
SELECT *,
       CASE WHEN column_name IN ('internal_store_id', 'internal_product_id', 'produto', 'pdv') THEN 'bigint'
            WHEN column_name = 'zipcode' THEN if(min_value > -2147483648 AND max_value < 2147483647, 'int', 'bigint')
            ELSE if(min_value > -3.4028234663852886e38 AND max_value < 3.4028234663852886e38, 'float', 'double')
       END AS narrow_type
FROM ranges
