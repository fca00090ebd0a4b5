-- uses: moving_averages, active_pairs
SELECT week, store_id, product_id, quantity
FROM moving_averages JOIN active_pairs USING (store_id, product_id)
WHERE origin = DATE '2023-01-02'
