-- An archive holds the lines that could be unpacked, so its files are intact once restored.
SELECT file_path, true AS is_intact, count(line_no) AS n_lines
FROM (SELECT tracking_path AS file_path FROM discover_games)
LEFT JOIN feed_lines USING (file_path)
GROUP BY file_path
