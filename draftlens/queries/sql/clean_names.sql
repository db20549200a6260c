-- Every drafted name, on a board or in the pick log, as the roster should spell it.
SELECT player, coalesce(
           (SELECT arg_min(roster_name, alias_seq) FROM name_aliases WHERE draft_name = stripped),
           stripped
       ) AS clean_name
FROM (
    SELECT player, replace(player, '.', '') AS stripped
    FROM (SELECT player FROM adp_snapshots UNION SELECT player FROM draft_picks)
)
