-- In hundredths, excess is four times the distance from the mean and scatter twelve times the variance.
-- uses: weekly_sales_with_lags
WITH measured AS (
    SELECT *, 4 * h0 - (h1 + h2 + h3 + h4) AS excess,
           4 * (h1 * h1 + h2 * h2 + h3 * h3 + h4 * h4) - (h1 + h2 + h3 + h4) * (h1 + h2 + h3 + h4) AS scatter
    FROM (
        SELECT *, (quantity_sum * 100)::HUGEINT AS h0, (COLUMNS('^q([1-4])$') * 100)::HUGEINT AS 'h\1'
        FROM weekly_sales_with_lags
    )
)
SELECT store_id, product_id, week_start, quantity_sum::DOUBLE AS quantity_sum,
       (q1 + q2 + q3 + q4)::DOUBLE / 4 AS rolling_mean_4, sqrt(scatter / 12) / 100 AS rolling_std_4,
       excess / 400 / rolling_std_4 AS z_score
FROM measured
WHERE scatter > 0 AND excess > 0 AND excess * excess > 12 * scatter
