SELECT internal_store_id AS store_id, internal_product_id AS product_id, transaction_date AS txn_date, reference_date,
       quantity, gross_value, net_value, discount, taxes, count(*) AS copies
FROM pos_transactions
GROUP BY ALL
HAVING count(*) > 1
