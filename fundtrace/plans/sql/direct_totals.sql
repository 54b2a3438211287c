SELECT * FROM direct_totals
