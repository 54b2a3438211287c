SELECT Cycle, industry, CAST(rnk AS INTEGER) AS rank, CID, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY Cycle, industry ORDER BY amount DESC, CID) AS rnk
  FROM candidate_totals)
WHERE rnk <= 10
