SELECT Cycle, coalesce(sum(amount) FILTER (WHERE industry NOT IN (SELECT Catcode FROM catcodes WHERE Catcode IN ({do_not_aggregate}))), 0) AS amount FROM candidate_totals GROUP BY Cycle
