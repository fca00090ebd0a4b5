WITH per_column AS (
    SELECT 'pos_transactions' AS table_name, *
    FROM (
        SELECT {'n': count(*), 'filled': count(COLUMNS(*)), 'nans': count_if(COLUMNS(*)::VARCHAR LIKE '%nan')} AS '\0'
        FROM pos_transactions
    ) UNPIVOT (counts FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT {'n': count(*), 'filled': count(COLUMNS(*)), 'nans': 0} AS '\0' FROM products)
    UNPIVOT (counts FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stores', *
    FROM (SELECT {'n': count(*), 'filled': count(COLUMNS(*)), 'nans': 0} AS '\0' FROM stores)
    UNPIVOT (counts FOR name IN (COLUMNS(*)))
)
SELECT table_name, coalesce(name, 'ALL') AS column_name, sum(counts.n)::BIGINT AS value_count,
       sum(counts.n - counts.filled)::BIGINT AS null_count, coalesce(sum(counts.nans), 0)::BIGINT AS nan_count
FROM per_column
GROUP BY table_name, ROLLUP (name)
