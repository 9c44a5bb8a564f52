try_cast(round({{functions/exact_number $1}}, 2) AS decimal(10, 2))
