SELECT Cycle, count(*) AS n_rows, count(*) FILTER (WHERE rule IN (1, 7)) AS n_unknown, 100.0 * count(*) FILTER (WHERE rule IN (1, 7)) / count(*) AS pct_unknown, coalesce(sum(Amount) FILTER (WHERE rule IN (1, 7)), 0) AS unknown_amount FROM classified GROUP BY Cycle
