, cat_first AS (
  SELECT Catcode, Sector FROM (SELECT *, row_number() OVER () AS _seq FROM catcodes)
  QUALIFY row_number() OVER (PARTITION BY Catcode ORDER BY _seq) = 1)
SELECT t.Cycle, c.Sector, sum(t.amount) AS amount, count(DISTINCT t.CID) AS n_candidates,
       count(DISTINCT t.industry) AS n_industries
FROM candidate_totals t LEFT JOIN cat_first c ON c.Catcode = t.industry
GROUP BY 1, 2
