-- uses: stream_feed_ingest
SELECT store_id, product_id, date_trunc('week', txn_date)::DATE AS week_start,
       sum(quantity)::DECIMAL(28, 2) AS quantity_sum,
       sum(net_value)::DECIMAL(28, 2) AS net_value_sum,
       sum(discount)::DECIMAL(28, 2) AS discount_sum,
       min(txn_date) AS first_sale_date,
       count(*) AS line_count
FROM stream_feed_ingest
GROUP BY ALL
