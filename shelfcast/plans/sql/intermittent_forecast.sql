-- uses: weekly_sales, active_pairs
WITH weeks AS (
    SELECT *, (week_start - lag(week_start) OVER (PARTITION BY store_id, product_id ORDER BY week_start)) / 7 AS gap
    FROM weekly_sales SEMI JOIN active_pairs USING (store_id, product_id)
), series AS (
    SELECT store_id, product_id, count(*) AS sales_weeks, list(quantity_sum::DOUBLE ORDER BY week_start) AS sizes,
           coalesce(list(gap ORDER BY week_start) FILTER (gap IS NOT NULL), [(DATE '2023-01-02' - max(week_start)) / 7])
               AS gaps
    FROM weeks
    GROUP BY ALL
)
SELECT store_id, product_id, sales_weeks,
       list_reduce(sizes, lambda level, size: level + 0.1 * (size - level)) AS order_size,
       list_reduce(gaps, lambda level, gap: level + 0.1 * (gap - level)) AS gap_weeks,
       order_size / gap_weeks AS weekly_rate
FROM series
