WITH files AS (
    SELECT
        feed_files.*,
        raw_lines AS records,
        records_ok AS good,
        row_number() OVER (PARTITION BY content ORDER BY start_time, file_name) AS arrival
    FROM feed_files JOIN ({{operators/feed_totals}}) USING (file_name)
)
SELECT *, coalesce(100 * records_ok / nullif(raw_lines, 0), 0) AS valid_transac_perc
FROM (
    SELECT
        coalesce(nullif(site_name, ''), 'unknown') AS site_name,
        start_time::date AS feed_day,
        count(*) AS file_count,
        count(*) FILTER (end_time IS NULL) AS unfinished_files,
        count(end_time) FILTER (good = 0) AS error_files,
        count(*) FILTER (records > 0 AND arrival > 1) AS copied_files,
        CAST(sum(IF(end_time IS NULL, 0, records)) AS bigint) AS raw_lines,
        CAST(sum(IF(end_time IS NULL, 0, good)) AS bigint) AS records_ok
    FROM files
    GROUP BY 1, 2
)
