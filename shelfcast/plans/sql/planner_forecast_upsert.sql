-- uses: planner_entry_faults
SELECT planner, semana AS week, pdv AS store_id, produto AS product_id, quantidade::BIGINT AS quantity,
       submitted_at, entry_id
FROM planner_entry_faults
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY planner, semana, pdv, produto ORDER BY submitted_at DESC, entry_id DESC) = 1
