-- uses: baseline_cells
SELECT weeks.week, count(sold) AS cell_count, coalesce(sum(sold), 0)::DECIMAL(28, 2) AS actual,
       coalesce(sum(expected), 0)::BIGINT AS forecast,
       coalesce(sum(abs(sold - expected)), 0)::DECIMAL(28, 2) AS abs_error,
       abs_error::DOUBLE / (actual::DOUBLE + 1e-9) AS wmape,
       coalesce(sum(abs(sold - expected)) FILTER (has_both), 0)::DOUBLE
           / (coalesce(sum(sold) FILTER (has_both), 0)::DOUBLE + 1e-9) AS matched_wmape
FROM range(0, 6) AS weeks(week) LEFT JOIN baseline_cells ON weeks.week IN (0, baseline_cells.week)
GROUP BY weeks.week
