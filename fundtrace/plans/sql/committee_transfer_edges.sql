SELECT Cycle, DonorID, RecipID, count(*) AS n_transfers, coalesce(sum(Amount), 0) AS amount FROM resolved GROUP BY Cycle, DonorID, RecipID
