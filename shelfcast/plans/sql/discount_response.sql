-- uses: clean_transactions
WITH weeks AS (
    SELECT store_id, product_id, sum(discount)::DOUBLE / sum(gross_value)::DOUBLE AS x, ln(sum(quantity)::DOUBLE) AS y
    FROM clean_transactions
    WHERE store_id IS NOT NULL AND txn_date < DATE '2023-01-02'
    GROUP BY store_id, product_id, date_trunc('week', txn_date)
    HAVING sum(quantity) > 0 AND sum(gross_value) > 0
),
centred AS (
    SELECT *, x - avg(x) OVER pair AS dx, y - avg(y) OVER pair AS dy
    FROM weeks
    WINDOW pair AS (PARTITION BY store_id, product_id)
),
fitted AS (
    SELECT *, sum(dx * dx) OVER product AS variation,
           CASE WHEN variation >= 0.0001 THEN sum(dx * dy) OVER product / variation END AS coefficient
    FROM centred
    WINDOW product AS (PARTITION BY product_id)
)
SELECT product_id, count(*) AS row_count, count(DISTINCT store_id) AS store_count,
       count(*) FILTER (x > 0) AS discounted_rows, round(max(coefficient), 5) AS slope,
       round(sqrt(sum((dy - coefficient * dx) ** 2) / (max(variation) * nullif(row_count - store_count - 1, 0))), 5)
           AS std_error
FROM fitted
GROUP BY product_id
