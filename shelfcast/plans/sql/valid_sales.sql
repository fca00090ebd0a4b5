-- The transactions with valid measures, of any product, with the measures rounded to two decimals.
SELECT internal_store_id AS store_id,
       internal_product_id AS product_id,
       transaction_date AS txn_date,
       (round_even(COLUMNS('^(quantity|gross_value|net_value|discount)$') * 100, 0)::BIGINT::DECIMAL(30, 0) * 0.01)
           ::DECIMAL(18, 2) AS '\1'
FROM pos_transactions
WHERE quantity > 0 AND gross_value > 0 AND net_value > 0 AND discount >= 0
  AND isfinite(quantity) AND isfinite(gross_value) AND isfinite(net_value) AND isfinite(discount)
  AND greatest(quantity, gross_value, net_value, discount) < 1e16
