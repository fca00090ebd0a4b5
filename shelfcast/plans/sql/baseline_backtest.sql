-- uses: moving_averages, weekly_sales
WITH steps AS (
    SELECT origin, unnest(range(1, 6)) AS week
    FROM unnest(['2022-09-19', '2022-10-24', '2022-11-28']::DATE[]) AS origins(origin)
), cells AS (
    SELECT origin, week, quantity, quantity_sum
    FROM (SELECT *, origin + 7 * (week - 1)::INT AS week_start FROM moving_averages WHERE last_week >= origin - 91)
    LEFT JOIN weekly_sales USING (store_id, product_id, week_start)
)
SELECT origin, week, count(quantity) AS pair_count, coalesce(sum(quantity_sum), 0)::DECIMAL(28, 2) AS actual,
       coalesce(sum(quantity), 0)::BIGINT AS forecast,
       coalesce(sum(abs(coalesce(quantity_sum, 0) - quantity)), 0)::DECIMAL(28, 2) AS abs_error,
       abs_error::DOUBLE / (actual::DOUBLE + 1e-9) AS wmape,
       coalesce(sum(abs(quantity_sum - quantity)), 0)::DOUBLE / (actual::DOUBLE + 1e-9) AS sold_wmape
FROM steps LEFT JOIN cells USING (origin, week)
GROUP BY origin, week
