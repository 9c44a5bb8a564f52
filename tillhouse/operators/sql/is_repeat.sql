($1 IS NOT NULL AND row_number() OVER (PARTITION BY $1 ORDER BY line_no) > 1)
