SELECT * REPLACE (
    nullif(player, '') AS player, nullif(team, '') AS team, nullif(position, '') AS position
)
FROM adp_snapshots
