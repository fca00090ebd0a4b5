-- Values are whole hundredths, and the mean of four is rounded in whole numbers, with ties to even.
-- uses: weekly_sales
WITH RECURSIVE steps AS (
    SELECT product_id, 0::BIGINT AS week, list(sold ORDER BY age) AS recent
    FROM (
        SELECT product_id, age,
               coalesce(sum(quantity_sum * 100) FILTER (week_start = DATE '2023-01-02' - 7 * age), 0)::HUGEINT AS sold
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS age FROM weekly_sales)
        GROUP BY product_id, age
    )
    GROUP BY product_id
    UNION ALL
    SELECT product_id, week + 1,
           [100 * (total // 400 + (2 * (total % 400) + (total // 400) % 2 > 400)::INT)] || recent[:3]
    FROM (SELECT *, list_sum(recent) AS total FROM steps WHERE week < 5)
),
shares AS (
    SELECT week, store_id, product_id, recent[1] // 100 AS product_forecast, weight,
           greatest(sum(weight * 100) OVER (PARTITION BY product_id, week), 1)::HUGEINT AS whole,
           product_forecast * (weight * 100)::HUGEINT AS claim
    FROM (
        SELECT store_id, product_id, sum(quantity_sum)::DECIMAL(28, 2) AS weight
        FROM weekly_sales
        WHERE month(week_start) >= 10
        GROUP BY ALL
    )
    JOIN steps USING (product_id)
    WHERE week > 0
)
SELECT week, store_id, product_id, product_forecast::BIGINT AS product_forecast, weight,
       (claim // whole + (
           row_number() OVER (PARTITION BY product_id, week ORDER BY claim % whole DESC, store_id)
               <= product_forecast - sum(claim // whole) OVER (PARTITION BY product_id, week)
       )::INT)::BIGINT AS quantity
FROM shares
