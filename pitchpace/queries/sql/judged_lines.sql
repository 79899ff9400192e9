-- Every line of a tracking file as JSON, and whether it is a frame, a blank or neither.
SELECT *,
       frame_id IS NOT NULL AND period_id IS NOT NULL AS is_good,
       NOT is_good AND trim(line_text, ' ') <> '' AS is_bad
FROM (
    SELECT *,
           regexp_extract(file_path, '^tracking_data/([^/]+)\.jsonl\.bz2$', 1) AS game_id,
           TRY_CAST(line_text AS JSON) AS line,
           CASE WHEN json_type(line, '$.frame_id') LIKE '%INT'
                THEN TRY_CAST(line ->> '$.frame_id' AS BIGINT) END AS frame_id,
           CASE WHEN json_type(line, '$.period_id') LIKE '%INT'
                THEN TRY_CAST(line ->> '$.period_id' AS INTEGER) END AS period_id
    FROM feed_lines
)
WHERE game_id <> ''
