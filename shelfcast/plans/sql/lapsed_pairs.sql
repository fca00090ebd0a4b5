-- uses: series_profile, active_pairs
SELECT store_id, product_id, last_week, idle_weeks, sales_weeks / ((last_week - first_week) / 7 + 2) AS sale_rate,
       pow(1 - sale_rate, idle_weeks) AS silence_chance
FROM series_profile SEMI JOIN active_pairs USING (store_id, product_id)
WHERE round(silence_chance, 9) < 0.01
