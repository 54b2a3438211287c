SELECT Cycle, CID, industry, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY Cycle, CID) <> 0
            THEN amount / sum(amount) OVER (PARTITION BY Cycle, CID) END AS share
FROM candidate_totals
