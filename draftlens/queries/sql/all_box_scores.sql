-- uses: all_passing, all_rushing, all_receiving, all_team_totals, roster_players
WITH roles AS (
    SELECT * EXCLUDE yac RENAME (yards AS pass_yards, tds AS pass_tds, air_yards AS pass_air_yards)
    FROM all_passing
    UNION ALL BY NAME
    SELECT * RENAME (yards AS rush_yards, tds AS rush_tds) FROM all_rushing
    UNION ALL BY NAME
    SELECT * RENAME (yards AS rec_yards, tds AS rec_tds, air_yards AS rec_air_yards)
    FROM all_receiving
), united AS (
    SELECT coalesce(r.player_id, '0') AS player_id, coalesce(r.posteam, '0') AS posteam,
           coalesce(r.game_id, '0') AS game_id, season, week,
           coalesce(max(COLUMNS(* EXCLUDE (player_id, posteam, game_id, season, week))), 0) AS "\0"
    FROM roles r
    GROUP BY r.player_id, r.posteam, r.game_id, season, week
)
SELECT player_id, full_player_name, position, posteam, game_id, season, week, attempts,
       completions, pass_yards, pass_air_yards, pass_tds, ints, sacks, sack_yards, carries,
       rush_yards, rush_tds, targets, catches, rec_yards, rec_tds, rec_air_yards, yac,
       sack_fum + rush_fum + rec_fum AS fum_lost,
       coalesce(team_targets, 0) AS team_targets, coalesce(team_air_yards, 0) AS team_air_yards,
       (pass_yards >= 300)::INT AS over300_pass, (pass_yards >= 400)::INT AS over400_pass,
       (rush_yards >= 100)::INT AS over100_rush, (rush_yards >= 175)::INT AS over175_rush,
       (rec_yards >= 100)::INT AS over100_rec, (rec_yards >= 175)::INT AS over175_rec,
       0.04 * pass_yards + 4 * pass_tds + 0.1 * (rush_yards + rec_yards)
           + 6 * (rush_tds + rec_tds) + 0.5 * catches - ints - fum_lost AS half_ppr,
       half_ppr + 0.5 * catches AS full_ppr
FROM united
LEFT JOIN all_team_totals USING (season, posteam, game_id)
LEFT JOIN roster_players USING (player_id)
QUALIFY row_number() OVER (PARTITION BY season, player_id, game_id ORDER BY posteam, week) = 1
