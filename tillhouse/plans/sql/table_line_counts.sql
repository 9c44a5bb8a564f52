SELECT
    '$1',
    count(*),
    count(validation_errors),
    (SELECT count(*) FROM fit_$1),
    (SELECT count(*) FROM shop_$1)
FROM validated_$1
