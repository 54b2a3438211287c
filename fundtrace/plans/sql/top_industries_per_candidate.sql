SELECT Cycle, CID, CAST(rnk AS INTEGER) AS rank, industry, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY Cycle, CID ORDER BY amount DESC, industry COLLATE "C") AS rnk
  FROM candidate_totals)
WHERE rnk <= 5
