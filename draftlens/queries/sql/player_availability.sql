-- uses: player_draft_values
SELECT market_id, player, round_num::INT AS round_num, count(*) AS drafts,
       count(*) FILTER (pick IS NULL OR pick >= 12 * (round_num - 1) + 1) AS available,
       available / drafts AS share
FROM player_draft_values JOIN range(1, 21) r(round_num) ON last_pick >= 12 * (round_num - 1) + 1
GROUP BY market_id, player, r.round_num
