-- uses: baseline_cells, product_attributes
WITH segments AS (
    UNPIVOT (
        SELECT sold, expected, status, category, subcategory, brand, manufacturer,
               coalesce(premise, 'Desconhecido') AS premise, coalesce(categoria_pdv, 'Desconhecido') AS store_category
        FROM baseline_cells JOIN product_attributes USING (product_id) LEFT JOIN stores ON pdv = store_id
    ) ON COLUMNS(* EXCLUDE (sold, expected)) INTO NAME attribute VALUE value
)
SELECT attribute, value, count(*) AS cell_count, sum(sold)::DECIMAL(28, 2) AS actual,
       sum(greatest(expected - sold, 0))::DECIMAL(28, 2) AS over_forecast,
       sum(greatest(sold - expected, 0))::DECIMAL(28, 2) AS under_forecast,
       (over_forecast + under_forecast)::DOUBLE / (actual::DOUBLE + 1e-9) AS wmape
FROM segments
GROUP BY attribute, value
