-- uses: weekly_sales, product_attributes
WITH sold AS (
    SELECT category, weekofyear(week_start) AS week_of_year, quantity_sum
    FROM weekly_sales JOIN product_attributes USING (product_id)
    WHERE week_start >= DATE '2022-01-03'
), weeks AS (
    SELECT category, week_of_year::INT AS week_of_year, coalesce(sum(quantity_sum), 0)::DECIMAL(28, 2) AS quantity,
           count(quantity_sum) AS selling_pairs
    FROM (SELECT category, unnest(range(1, 53)) AS week_of_year FROM sold GROUP BY category)
    LEFT JOIN sold USING (category, week_of_year)
    GROUP BY ALL
)
SELECT *, quantity::DOUBLE / nullif(avg(quantity) OVER (PARTITION BY category), 0) AS season_index FROM weeks
