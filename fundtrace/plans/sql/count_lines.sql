SELECT path, count(DISTINCT line_no) AS n_lines,
       count(DISTINCT line_no) FILTER (WHERE octet_length(value) = 0) AS n_blank
FROM raw_lines GROUP BY path
