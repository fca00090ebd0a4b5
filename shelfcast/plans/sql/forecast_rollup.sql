-- uses: baseline_forecast, product_attributes
SELECT week, ['brand', 'manufacturer', NULL, 'total'][grouping(p.manufacturer, p.brand) + 1] AS grain,
       coalesce(p.manufacturer, 'ALL') AS manufacturer, coalesce(p.brand, 'ALL') AS brand,
       sum(quantity)::BIGINT AS quantity,
       count(DISTINCT store_id) FILTER (quantity > 0) AS store_count,
       count(DISTINCT product_id) FILTER (quantity > 0) AS product_count
FROM baseline_forecast JOIN product_attributes AS p USING (product_id)
GROUP BY week, ROLLUP (p.manufacturer, p.brand)
