-- uses: categorical_values
SELECT feature, value,
       row_number() OVER (
           PARTITION BY feature
           ORDER BY CASE WHEN feature IN ('store_id', 'product_id', 'month', 'quarter', 'day_of_month')
                         THEN value::BIGINT END,
                    value
       ) - 1 AS code,
       count(*) AS row_count
FROM categorical_values
GROUP BY feature, value
