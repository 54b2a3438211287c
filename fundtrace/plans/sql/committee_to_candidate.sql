SELECT Cycle, CmteID, CID FROM c2c
