-- The recursive moving average of every pair, from the start of the horizon and from three earlier Mondays.
-- Values are whole hundredths, and the mean is rounded in whole numbers, with ties to even.
-- uses: weekly_sales
WITH RECURSIVE steps AS (
    SELECT origin, store_id, product_id, max(week_start) AS last_week, 0::BIGINT AS week,
           list((quantity_sum * 100)::HUGEINT ORDER BY week_start DESC)[:4] AS recent
    FROM (
        SELECT *, unnest(['2022-09-19', '2022-10-24', '2022-11-28', '2023-01-02']::DATE[]) AS origin FROM weekly_sales
    )
    WHERE week_start < origin
    GROUP BY origin, store_id, product_id
    UNION ALL
    SELECT origin, store_id, product_id, last_week, week + 1,
           [100 * (total // unit + (2 * (total % unit) + (total // unit) % 2 > unit)::INT)] || recent[:3]
    FROM (SELECT *, list_sum(recent) AS total, 100 * len(recent) AS unit FROM steps WHERE week < 5)
)
SELECT origin, week, store_id, product_id, last_week, (recent[1] // 100)::BIGINT AS quantity FROM steps WHERE week > 0
