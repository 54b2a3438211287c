SELECT * FROM candidate_totals
