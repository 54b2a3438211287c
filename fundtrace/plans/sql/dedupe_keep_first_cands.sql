SELECT * FROM cands_first
