try_cast(round({{functions/exact_number $1}}, 0) AS integer)
