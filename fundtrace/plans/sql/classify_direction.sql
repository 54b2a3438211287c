SELECT Cycle, FECRecNo, Filerid, RecipID, Otherid, Type, Amount, rule, CASE WHEN rule IN (3, 4, 5) THEN true WHEN rule IN (2, 6) THEN false END AS filer_is_donor FROM classified_all
