WITH RECURSIVE names AS (
    SELECT name
    FROM (
        SELECT player AS name FROM adp_snapshots
        UNION SELECT full_player_name FROM roster
        UNION SELECT unnest([draft_name, roster_name]) FROM name_aliases
    )
    WHERE name IS NOT NULL
), links AS (
    SELECT draft_name AS a, roster_name AS b FROM name_aliases
    UNION SELECT roster_name, draft_name FROM name_aliases
    UNION SELECT x.full_player_name, y.full_player_name
    FROM roster x JOIN roster y USING (player_id)
    UNION SELECT x.name, y.name
    FROM names x JOIN names y ON replace(x.name, '.', '') = replace(y.name, '.', '')
), reached AS (
    SELECT name, name AS other FROM names
    UNION
    SELECT name, b FROM reached JOIN links ON a = other WHERE b IS NOT NULL
)
SELECT name, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY name
