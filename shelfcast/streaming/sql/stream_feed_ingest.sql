-- uses: sellable_products
SELECT DISTINCT line_id, sent_at, internal_store_id AS store_id, internal_product_id AS product_id,
       try_cast(left(transaction_date, 10) AS DATE) AS txn_date,
       (round_even(COLUMNS('^(quantity|gross_value|net_value|discount)$') * 100, 0)::BIGINT::DECIMAL(30, 0) * 0.01)
           ::DECIMAL(18, 2) AS '\1'
FROM pos_feed
WHERE quantity > 0 AND gross_value > 0 AND net_value > 0 AND discount >= 0
  AND isfinite(quantity) AND isfinite(gross_value) AND isfinite(net_value) AND isfinite(discount)
  AND greatest(quantity, gross_value, net_value, discount) < 1e16
  AND store_id IS NOT NULL
  AND internal_product_id IN (SELECT product_id FROM sellable_products)
  AND txn_date::VARCHAR = left(transaction_date, 10)
