-- uses: weekly_sales, product_attributes
WITH with_prior AS (
    SELECT *, coalesce(avg(quantity_sum) OVER (ORDER BY week_start RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0)
                  AS prior_mean
    FROM weekly_sales JOIN product_attributes USING (product_id)
)
SELECT store_id, product_id, week_start, prior_mean,
       (coalesce(sum(quantity_sum) OVER store, 0) + 20 * prior_mean) / (count(*) OVER store + 20) AS store_mean,
       (coalesce(sum(quantity_sum) OVER product, 0) + 20 * prior_mean) / (count(*) OVER product + 20) AS product_mean,
       (coalesce(sum(quantity_sum) OVER brand, 0) + 20 * prior_mean) / (count(*) OVER brand + 20) AS brand_mean,
       (coalesce(sum(quantity_sum) OVER maker, 0) + 20 * prior_mean) / (count(*) OVER maker + 20) AS manufacturer_mean
FROM with_prior
WINDOW store AS (PARTITION BY store_id ORDER BY week_start RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       product AS (PARTITION BY product_id ORDER BY week_start RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       brand AS (PARTITION BY brand ORDER BY week_start RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       maker AS (PARTITION BY manufacturer ORDER BY week_start RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
