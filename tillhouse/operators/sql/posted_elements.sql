bodies AS (
    SELECT DISTINCT
        batch_id,
        received_at,
        CASE WHEN json_valid(body) THEN IF(json_type(body) = 'ARRAY', body, NULL) END AS body
    FROM event_batches
),
elements AS (
    SELECT
        batch_id,
        received_at,
        CAST(unnest(range(CAST(json_array_length(body) AS bigint))) AS integer) AS element_index,
        coalesce(unnest(json_extract(body, '$[*]')), 'null'::json) AS element
    FROM bodies
),
element_fields AS (
    SELECT
        * EXCLUDE (element),
        json_type(element, '$.user_id') AS user_kind,
        json_type(element, '$.product_id') AS product_kind,
        json_type(element, '$.event_type') AS type_kind,
        json_type(element, '$.event_timestamp') AS time_kind,
        json_extract_string(element, '$.user_id') AS user_text,
        json_extract_string(element, '$.product_id') AS product_text,
        json_extract_string(element, '$.event_type') AS event_type,
        json_extract_string(element, '$.event_timestamp') AS time_text
    FROM elements
),
checked_elements AS (
    SELECT
        *,
        {{functions/id user_text}} AS user_id,
        {{functions/id product_text}} AS product_id,
        {{functions/time time_text}} AS event_timestamp,
        list_filter([
            IF(user_kind IS NULL, 'Missing required field: user_id', NULL),
            IF(type_kind IS NULL, 'Missing required field: event_type', NULL),
            IF(time_kind IS NULL, 'Missing required field: event_timestamp', NULL),
            IF(
                type_kind IS NULL OR event_type IN ('page_view', 'add_to_cart', 'purchase'),
                NULL,
                'Invalid event_type. Must be one of [''page_view'', ''add_to_cart'', ''purchase'']'
            ),
            IF(
                time_kind IS NULL OR event_timestamp IS NOT NULL,
                NULL,
                'Invalid timestamp format. Must be ISO8601'
            ),
            IF(
                user_kind IS NULL OR user_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                    OR regexp_full_match(user_text, ' *[+-]?[0-9]+ *'),
                NULL,
                'user_id must be an integer'
            ),
            IF(
                product_text IS NULL OR product_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
                    OR regexp_full_match(product_text, ' *[+-]?[0-9]+ *'),
                NULL,
                'product_id must be an integer'
            )
        ], lambda message: message IS NOT NULL) AS errors
    FROM element_fields
)
