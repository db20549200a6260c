-- uses: clean_names, all_box_scores
WITH members AS (
    SELECT market_id, draft_id, seat, player, first(position ORDER BY pick) AS drafted_as
    FROM draft_picks
    GROUP BY ALL
), lineups AS (
    SELECT market_id, draft_id, seat, max(full_ppr) AS score
    FROM members JOIN clean_names USING (player)
    JOIN all_box_scores ON full_player_name = clean_name AND season = 2020
    GROUP BY market_id, draft_id, seat, player, drafted_as, week
    QUALIFY row_number() OVER (
        PARTITION BY market_id, draft_id, seat, drafted_as, week ORDER BY score DESC
    ) <= MAP {'QB': 1, 'RB': 2, 'WR': 3, 'TE': 1}[drafted_as]
)
SELECT market_id, draft_id, seat, coalesce(sum(score), 0)::DOUBLE AS points,
       row_number() OVER (PARTITION BY market_id, draft_id ORDER BY points DESC, seat)::INT AS place
FROM (SELECT DISTINCT market_id, draft_id, seat FROM draft_picks)
LEFT JOIN lineups USING (market_id, draft_id, seat)
GROUP BY market_id, draft_id, seat
