-- uses: series_profile
SELECT store_id, product_id, (DATE '2023-01-02' - first_week) / 7 / sales_weeks AS weeks_per_sale,
       coalesce(pow(std_quantity / nullif(mean_quantity, 0), 2) * (sales_weeks - 1) / sales_weeks, 0) AS size_variation,
       CASE WHEN round(size_variation, 6) > 0.49 THEN if(weeks_per_sale > 1.32, 'lumpy', 'erratic')
            ELSE if(weeks_per_sale > 1.32, 'intermittent', 'smooth')
       END AS demand_class
FROM series_profile
