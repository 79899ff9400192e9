-- The entries of each game's roster file, if that file is a JSON list of objects.
SELECT game_id, entries
FROM (
    SELECT game_id, TRY_CAST(file_text AS JSON) AS document,
           json_extract(document, '$[*]') AS entries
    FROM discover_games
    JOIN landing_files ON file_path = roster_path
)
WHERE json_type(document) = 'ARRAY'
  AND len([entry FOR entry IN entries IF json_type(entry) = 'OBJECT']) = len(entries)
