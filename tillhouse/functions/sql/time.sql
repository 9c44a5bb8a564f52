CASE WHEN NOT starts_with($1, '0000') AND regexp_full_match(
    $1,
    '(?s)\d{4}-\d\d-\d\d(.([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d{3}|\.\d{6})?)?)?'
    || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{6})?)?)?)?'
) THEN try_cast(
    left($1, 10) || ' ' || regexp_extract(substr($1, 12), '^[0-9:.]*')
    || substr('00:00:00', length(regexp_extract(substr($1, 12), '^[0-9:.]*')) + 1)
    AS timestamp
) END
