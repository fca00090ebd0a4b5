-- uses: weekly_sales, active_pairs
WITH candidates AS (
    SELECT store_id, product_id, unnest(range(1, 10)) / 10 AS alpha,
           list({'level': quantity_sum::DOUBLE, 'missed': 0::DOUBLE} ORDER BY week_start) AS weeks
    FROM weekly_sales SEMI JOIN active_pairs USING (store_id, product_id)
    GROUP BY store_id, product_id
), fits AS (
    SELECT store_id, product_id, alpha,
           list_reduce(weeks, lambda so_far, seen: {
               'level': so_far.level + alpha * (seen.level - so_far.level),
               'missed': so_far.missed + abs(seen.level - so_far.level)
           }) AS fit
    FROM candidates
), best_fits AS (
    SELECT * FROM fits QUALIFY fit.missed <= min(fit.missed) OVER (PARTITION BY store_id, product_id) + 0.000001
)
SELECT store_id, product_id, alpha, fit.missed AS abs_error, fit.level AS forecast
FROM best_fits
QUALIFY alpha = min(alpha) OVER (PARTITION BY store_id, product_id)
