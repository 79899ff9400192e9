SELECT document ->> '$.id' AS game_id,
       document ->> '$.date' AS match_date,
       document ->> '$.season' AS season,
       document ->> '$.competition.id' AS competition_id,
       document ->> '$.competition.name' AS competition_name,
       document ->> '$.stadium.name' AS stadium_name,
       document ->> '$.homeTeam.id' AS home_team_id,
       document ->> '$.homeTeam.name' AS home_team_name,
       document ->> '$.homeTeam.shortName' AS home_team_short,
       document ->> '$.awayTeam.id' AS away_team_id,
       document ->> '$.awayTeam.name' AS away_team_name,
       document ->> '$.awayTeam.shortName' AS away_team_short,
       TRY_CAST((document -> '$.stadium.pitches[0].length')::VARCHAR AS DOUBLE) AS pitch_length,
       TRY_CAST((document -> '$.stadium.pitches[0].width')::VARCHAR AS DOUBLE) AS pitch_width,
       TRY_CAST((document -> '$.fps')::VARCHAR AS DOUBLE) AS fps,
       TRY_CAST((document -> '$.week')::VARCHAR AS INTEGER) AS match_week
FROM valid_metadata
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY file_path) = 1
