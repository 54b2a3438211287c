SELECT CID, industry, amount FROM candidate_totals WHERE Cycle = 2016
