-- uses: numeric_ranges
WITH narrow AS (SELECT column_name FROM numeric_ranges WHERE narrow_type = 'float')
SELECT internal_store_id AS store_id, internal_product_id AS product_id, transaction_date AS txn_date, reference_date,
       if('quantity' IN (FROM narrow), quantity::FLOAT::DOUBLE, quantity) AS quantity,
       if('gross_value' IN (FROM narrow), gross_value::FLOAT::DOUBLE, gross_value) AS gross_value,
       if('net_value' IN (FROM narrow), net_value::FLOAT::DOUBLE, net_value) AS net_value,
       if('discount' IN (FROM narrow), discount::FLOAT::DOUBLE, discount) AS discount,
       if('taxes' IN (FROM narrow), taxes::FLOAT::DOUBLE, taxes) AS taxes
FROM pos_transactions
