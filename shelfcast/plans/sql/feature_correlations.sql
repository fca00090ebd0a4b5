-- uses: feature_table
WITH observations AS (
    UNPIVOT (
        SELECT quantity_sum, COLUMNS('^(week_of_year|day_of_year|lag_.|rolling_.*|net_value_sum|discount_sum)$')::DOUBLE
        FROM feature_table
    ) ON COLUMNS(* EXCLUDE quantity_sum) INTO NAME feature VALUE value
), ranked AS (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank,
           (rank() OVER by_target + count(*) OVER by_target) / 2 AS target_rank
    FROM observations
    WINDOW by_value AS (PARTITION BY feature ORDER BY round(value, 6)),
           by_target AS (PARTITION BY feature ORDER BY round(quantity_sum, 6))
)
SELECT feature, count(value) AS row_count,
       nullif(corr(value, quantity_sum), 'nan') AS pearson, nullif(corr(value_rank, target_rank), 'nan') AS spearman
FROM unnest(['week_of_year', 'day_of_year', 'lag_1', 'lag_2', 'lag_3', 'lag_4', 'rolling_mean_4', 'rolling_std_4',
             'net_value_sum', 'discount_sum']) AS features(feature)
LEFT JOIN ranked USING (feature)
GROUP BY feature
