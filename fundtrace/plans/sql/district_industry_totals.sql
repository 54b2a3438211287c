SELECT t.Cycle, c.DistIDRunFor, t.industry, sum(t.amount) AS amount FROM candidate_totals t LEFT JOIN cands_first c ON c.Cycle = t.Cycle AND c.CID = t.CID GROUP BY 1, 2, 3
