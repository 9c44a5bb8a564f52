-- The fraction [numerator, denominator], rounded half away from zero to two places.
CAST(
    sign(($1)[1]) * sign(($1)[2]) * (
        (200 * abs(CAST(($1)[1] * 100 AS hugeint)) + abs(CAST(($1)[2] * 100 AS hugeint)))
        // nullif(2 * abs(CAST(($1)[2] * 100 AS hugeint)), 0)
    ) AS decimal(22, 0)
) * 0.01
