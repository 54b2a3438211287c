SELECT Cycle, CmteID FROM party_cmtes
