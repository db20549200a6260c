WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY market_id, player) AS squads,
           count(DISTINCT (draft_id, seat)) OVER (PARTITION BY market_id) AS all_squads
    FROM (
        SELECT DISTINCT market_id, draft_id, seat, player FROM draft_picks WHERE player IS NOT NULL
    )
)
SELECT market_id,
       row_number() OVER (PARTITION BY market_id ORDER BY count(*) DESC, a.player, b.player)::INT
           AS pair_rank,
       a.player AS player_a, b.player AS player_b, count(*) AS together, a.squads AS squads_a,
       b.squads AS squads_b, together * a.all_squads / (a.squads * b.squads) AS lift
FROM members a JOIN members b USING (market_id, draft_id, seat)
WHERE a.player < b.player
GROUP BY market_id, a.player, b.player, a.squads, b.squads, a.all_squads
HAVING together >= 2
QUALIFY pair_rank <= 20
