-- uses: consolidated_sales
SELECT month_start,
       ['category_premise', 'category', 'premise', 'total'][grouping(sales.category, sales.premise) + 1] AS grain,
       coalesce(sales.category, 'ALL') AS category, coalesce(sales.premise, 'ALL') AS premise,
       count(*) AS transaction_count, count(DISTINCT store_id) AS store_count,
       sum(COLUMNS('^(quantity|gross_value|net_value|discount)$'))::DECIMAL(28, 2) AS '\1',
       sum(sales.discount)::DOUBLE / nullif(sum(sales.gross_value), 0) AS discount_rate
FROM (SELECT *, date_trunc('month', txn_date)::DATE AS month_start FROM consolidated_sales) AS sales
WHERE txn_date IS NOT NULL
GROUP BY month_start, CUBE (sales.category, sales.premise)
