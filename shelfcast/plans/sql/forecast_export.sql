-- uses: baseline_forecast
SELECT week AS semana, store_id AS pdv, product_id AS produto, quantity AS quantidade,
       CASE WHEN count(*) OVER () <= 1500000 THEN 'within'
            WHEN count(*) FILTER (quantity > 0) OVER () <= 1500000 THEN 'zeros_dropped'
            ELSE 'over'
       END AS limit_status
FROM baseline_forecast
QUALIFY limit_status = 'within' OR quantity > 0
