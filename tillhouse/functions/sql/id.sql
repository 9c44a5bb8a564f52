CASE WHEN {{functions/exact_number $1}} = floor({{functions/exact_number $1}})
    THEN try_cast({{functions/exact_number $1}} AS bigint)
END
