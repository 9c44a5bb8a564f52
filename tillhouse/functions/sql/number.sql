CASE WHEN regexp_full_match($1, '(?i) *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *')
    THEN try_cast(trim($1, ' ') AS double)
END
