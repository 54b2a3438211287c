SELECT Cycle, CID, count(*) AS n_industries, sum(p * p) AS hhi, max(p) AS top_share
FROM (SELECT Cycle, CID, amount / sum(amount) OVER (PARTITION BY Cycle, CID) AS p
      FROM candidate_totals WHERE amount > 0)
GROUP BY Cycle, CID
