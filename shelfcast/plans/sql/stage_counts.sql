-- uses: sold_products, clean_transactions, weekly_sales, active_pairs
UNPIVOT (
    SELECT (SELECT count(*) FROM pos_transactions) AS raw,
           (SELECT coalesce(sum(transaction_count), 0)::BIGINT FROM sold_products) AS sellable,
           (SELECT count(*) FROM sold_products) AS sold_products,
           (SELECT count(*) FROM clean_transactions) AS clean,
           (SELECT count(store_id) FROM clean_transactions WHERE txn_date < DATE '2023-01-02') AS history,
           (SELECT count(*) FROM weekly_sales) AS weekly,
           (SELECT count(DISTINCT (store_id, product_id)) FROM weekly_sales) AS series,
           (SELECT count(*) FROM active_pairs) AS active_pairs,
           (SELECT 5 * count(*) FROM active_pairs) AS forecast_rows
) ON COLUMNS(*) INTO NAME stage VALUE row_count
