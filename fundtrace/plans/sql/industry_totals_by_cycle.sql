, per_cycle AS (
  SELECT Cycle, industry, sum(amount) AS total, count(DISTINCT CID) AS n_candidates
  FROM candidate_totals GROUP BY Cycle, industry)
SELECT c.Cycle, c.industry, c.total, c.n_candidates, p.total AS prev_total, c.total - p.total AS change
FROM per_cycle c LEFT JOIN per_cycle p ON p.Cycle = c.Cycle - 2 AND p.industry = c.industry
