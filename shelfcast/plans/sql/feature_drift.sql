-- uses: feature_table, weekly_sales_with_lags, active_pairs
WITH both_sides AS (
    SELECT true AS is_train, lag_1, lag_2, lag_3, lag_4, rolling_mean_4, rolling_std_4 FROM feature_table
    UNION ALL
    SELECT false, quantity_sum, coalesce(q1, 0), coalesce(q2, 0), coalesce(q3, 0),
           coalesce((quantity_sum + q1 + q2 + q3)::DOUBLE / 4, 0),
           if(q3 IS NULL, 0, list_stddev_samp([quantity_sum, q1, q2, q3]))
    FROM weekly_sales_with_lags SEMI JOIN active_pairs USING (store_id, product_id)
    QUALIFY week_start = max(week_start) OVER (PARTITION BY store_id, product_id)
), shares AS (
    SELECT *,
           count(*) FILTER (is_train) OVER up_to / nullif(count(*) FILTER (is_train) OVER whole, 0)
           - count(*) FILTER (NOT is_train) OVER up_to / nullif(count(*) FILTER (NOT is_train) OVER whole, 0) AS gap
    FROM (UNPIVOT both_sides ON COLUMNS(* EXCLUDE is_train) INTO NAME feature VALUE value)
    WINDOW up_to AS (PARTITION BY feature ORDER BY round(value, 6)), whole AS (PARTITION BY feature)
)
SELECT feature, avg(value) FILTER (is_train) AS train_mean, avg(value) FILTER (NOT is_train) AS forecast_mean,
       max(abs(gap)) AS distance
FROM unnest(['lag_1', 'lag_2', 'lag_3', 'lag_4', 'rolling_mean_4', 'rolling_std_4']) AS features(feature)
LEFT JOIN shares USING (feature)
GROUP BY feature
