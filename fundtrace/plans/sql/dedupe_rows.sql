SELECT DISTINCT * FROM cands
