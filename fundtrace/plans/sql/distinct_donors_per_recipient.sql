SELECT Cycle, RecipID, count(*) AS n_gifts,
       count(DISTINCT CASE WHEN ContribID <> '' THEN ContribID END) AS n_donors,
       count(*) FILTER (WHERE ContribID IS NULL OR ContribID = '') AS n_unidentified
FROM indivs WHERE RecipID IS NOT NULL
GROUP BY Cycle, RecipID
