-- A predictor is held as four times its value in hundredths, so that it can be rounded in whole numbers.
-- uses: weekly_sales_with_lags
WITH predictors AS (
    SELECT 'lag_1' AS predictor, *, coalesce(q1 * 400, 0)::HUGEINT AS value FROM weekly_sales_with_lags
    UNION ALL
    SELECT 'rolling_mean_4', *, coalesce((q1 + q2 + q3 + q4) * 100, 0)::HUGEINT FROM weekly_sales_with_lags
), scored AS (
    SELECT predictor, unnest([0, month(first_sale_date)])::INT AS month, quantity_sum,
           (value // 400 + (2 * (value % 400) + (value // 400) % 2 > 400)::INT)::BIGINT AS prediction
    FROM predictors
    UNION ALL
    VALUES ('lag_1', 0, NULL, NULL), ('rolling_mean_4', 0, NULL, NULL)
)
SELECT predictor, month, count(quantity_sum) AS row_count, coalesce(sum(quantity_sum), 0)::DECIMAL(28, 2) AS actual,
       coalesce(sum(abs(quantity_sum - prediction)), 0)::DECIMAL(28, 2) AS abs_error,
       abs_error::DOUBLE / (actual::DOUBLE + 1e-9) AS wmape
FROM scored
GROUP BY predictor, month
