SELECT Cycle, FECRecNo, Filerid, RecipID, Otherid, Amount, Amend, Type, RealCode
FROM pac_other WHERE Type IN ({support_types})
