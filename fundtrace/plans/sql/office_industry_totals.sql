SELECT t.Cycle,
       CASE substr(c.FECCandID, 1, 1) WHEN 'H' THEN 'House' WHEN 'S' THEN 'Senate' WHEN 'P' THEN 'President' END AS office,
       t.industry, sum(t.amount) AS amount, count(DISTINCT t.CID) AS n_candidates
FROM candidate_totals t LEFT JOIN cands_first c ON c.Cycle = t.Cycle AND c.CID = t.CID
GROUP BY 1, 2, 3
