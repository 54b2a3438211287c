"""Fields of the cycle text files, in the order in which the files hold them."""

LAYOUTS = {
    "cands": "Cycle int, FECCandID string, CID string, FirstLastP string, Party string, DistIDRunFor string, DistIDCurr string, "
             "CurrCand string, CycleCand string, CRPICO string, RecipCode string, NoPacs string",
    "cmtes": "Cycle int, CmteID string, PACShort string, Affiliate string, Ultorg string, RecipID string, RecipCode string, "
             "FECCandID string, Party string, PrimCode string, Source string, Sensitive string, Foreign string, Active string",
    "pacs": "Cycle int, FECRecNo string, PACID string, CID string, Amount decimal(18,2), Date string, RealCode string, Type string, "
            "DI string, FECCandID string",
    "pac_other": "Cycle int, FECRecNo string, Filerid string, DonorCmte string, ContribLendTrans string, City string, State string, "
                 "Zip string, FECOccEmp string, Primcode string, Date string, Amount decimal(18,2), RecipID string, Party string, "
                 "Otherid string, RecipCode string, RecipPrimcode string, Amend string, Report string, PG string, Microfilm string, "
                 "Type string, RealCode string, Source string",
    "indivs": "Cycle int, FECTransID string, ContribID string, Contrib string, RecipID string, Orgname string, UltOrg string, "
              "RealCode string, Date string, Amount decimal(18,2), Street string, City string, State string, Zip string, "
              "RecipCode string, Type string, CmteID string, OtherID string, Gender string, Microfilm string, Occupation string, "
              "Employer string, Source string",
}
