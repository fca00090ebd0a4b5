-- Each planner's entry with its first fault, if it has one.
SELECT *,
       CASE WHEN pdv IS NULL OR produto IS NULL THEN 'bad_key'
            WHEN semana IS NULL OR semana NOT BETWEEN 1 AND 5 THEN 'bad_week'
            WHEN quantidade IS NULL OR isnan(quantidade) OR quantidade NOT BETWEEN 0 AND 1e9
                 OR quantidade <> floor(quantidade) THEN 'bad_quantity'
       END AS fault
FROM planner_forecasts
