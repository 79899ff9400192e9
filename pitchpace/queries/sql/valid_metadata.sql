-- The match object of each metadata file that has one with an id.
SELECT file_path, document
FROM (
    SELECT file_path, TRY_CAST(file_text AS JSON) AS whole,
           CASE WHEN json_type(whole) = 'ARRAY' THEN json_extract(whole, '$[0]') ELSE whole END
               AS document
    FROM landing_files
    WHERE starts_with(file_path, 'metadata/') AND ends_with(file_path, '.json')
)
WHERE (document ->> '$.id') IS NOT NULL
