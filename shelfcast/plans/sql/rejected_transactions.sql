SELECT internal_store_id AS store_id, internal_product_id AS product_id, transaction_date AS txn_date, reference_date,
       quantity, gross_value, net_value, discount, taxes,
       CASE WHEN produto IS NULL THEN 'unknown_product'
            WHEN label IN ('Discontinued', 'Close Out', 'Clearing', 'Allocated') THEN 'excluded_status'
            WHEN quantity IS NULL OR isnan(quantity) OR quantity <= 0 OR quantity >= 1e16 THEN 'bad_quantity'
            WHEN net_value IS NULL OR isnan(net_value) OR net_value <= 0 OR net_value >= 1e16 THEN 'bad_net_value'
            WHEN gross_value IS NULL OR isnan(gross_value) OR gross_value <= 0 OR gross_value >= 1e16
                THEN 'bad_gross_value'
            WHEN discount IS NULL OR isnan(discount) OR discount < 0 OR discount >= 1e16 THEN 'bad_discount'
       END AS reason
FROM pos_transactions LEFT JOIN products ON produto = internal_product_id
WHERE reason IS NOT NULL
