-- uses: clean_names
WITH names AS (
    SELECT DISTINCT player, team, position, clean_name
    FROM adp_snapshots JOIN clean_names USING (player)
    WHERE position != 'TDSP'
), played AS (
    SELECT DISTINCT posteam, unnest([passer_player_id, rusher_player_id, receiver_player_id]) AS id
    FROM play_by_play WHERE season = 2020
), pairs AS (
    SELECT DISTINCT names.*, roster.player_id AS candidate
    FROM names LEFT JOIN roster
        ON replace(full_player_name, '.', '') = replace(clean_name, '.', '')
        AND roster.player_id IS NOT NULL
), tested AS (
    SELECT *, EXISTS (FROM played WHERE id = candidate AND posteam = team) AS on_team,
           EXISTS (FROM roster WHERE player_id = candidate AND position = pairs.position) AS fits
    FROM pairs
), after_team AS (
    SELECT *, count(candidate) OVER (PARTITION BY player, team, position) AS candidates
    FROM tested
    QUALIFY on_team = max(on_team) OVER (PARTITION BY player, team, position)
), after_position AS (
    SELECT *, count(*) OVER (PARTITION BY player, team, position) AS left_by_team
    FROM after_team
    QUALIFY fits = max(fits) OVER (PARTITION BY player, team, position)
)
SELECT player, team, position, clean_name, candidates,
       CASE WHEN candidates = 0 THEN 'unknown'
            WHEN candidates = 1 THEN 'by_name'
            WHEN left_by_team = 1 THEN 'by_team'
            WHEN count(*) = 1 THEN 'by_position'
            ELSE 'ambiguous' END AS status,
       if(count(*) = 1, min(candidate), NULL) AS player_id
FROM after_position
GROUP BY player, team, position, clean_name, candidates, left_by_team
