-- uses: stream_feed_ingest
WITH lines AS (
    SELECT *, date_trunc('week', txn_date)::DATE AS week_start, sent_at >= week_start + 9 AS is_late
    FROM stream_feed_ingest
)
SELECT product_id, week_start,
       count(*) FILTER (NOT is_late) AS on_time_lines,
       coalesce(sum(quantity) FILTER (NOT is_late), 0)::DECIMAL(28, 2) AS on_time_quantity,
       count(*) FILTER (is_late) AS late_lines,
       coalesce(sum(quantity) FILTER (is_late), 0)::DECIMAL(28, 2) AS late_quantity
FROM lines
WHERE week_start + 9 <= (SELECT max(sent_at) FROM lines)
GROUP BY ALL
