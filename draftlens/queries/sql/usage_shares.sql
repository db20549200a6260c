-- uses: all_box_scores
SELECT player_id, posteam, count(*) AS games, sum(carries)::BIGINT AS carries,
       sum(targets)::BIGINT AS targets, sum(rec_air_yards)::BIGINT AS air_yards,
       sum(b.carries) / nullif(sum(t.team_carries), 0) AS carry_share,
       sum(b.targets) / nullif(sum(t.team_targets), 0) AS target_share,
       sum(rec_air_yards) / nullif(sum(t.team_air_yards), 0) AS air_yard_share
FROM all_box_scores b JOIN all_team_totals t USING (season, posteam, game_id)
WHERE season = 2020 AND player_id != '0' AND posteam != '0' AND game_id != '0'
GROUP BY player_id, posteam
