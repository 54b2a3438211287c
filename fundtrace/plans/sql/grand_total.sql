SELECT b.Cycle, b.before_rollup, coalesce(a.after_rollup, 0) AS after_rollup FROM (SELECT Cycle, sum(amount) AS before_rollup FROM recipient_totals GROUP BY Cycle) b LEFT JOIN (SELECT Cycle, sum(amount) AS after_rollup FROM candidate_totals GROUP BY Cycle) a ON a.Cycle = b.Cycle
