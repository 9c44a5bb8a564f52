CASE WHEN {{functions/number $1}} IS NOT NULL THEN try_cast(trim($1, ' ') AS decimal(38, 18)) END
