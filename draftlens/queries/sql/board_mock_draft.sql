-- uses: daily_draft_ranks, season_results
WITH RECURSIVE offers AS MATERIALIZED (
    FROM daily_draft_ranks
    WHERE player IS NOT NULL
    QUALIFY overall_rank = min(overall_rank) OVER (PARTITION BY market_id, scrape_date, player)
), turns AS (
    SELECT (n + 1)::INT AS pick, if(n // 12 % 2 = 0, n % 12 + 1, 12 - n % 12)::INT AS seat
    FROM range(84) AS numbers(n)
), draft AS (
    SELECT DISTINCT market_id, scrape_date, 0 AS pick, []::INT[] AS taken, []::TEXT[] AS filled
    FROM offers
    UNION ALL
    SELECT turn.market_id, turn.scrape_date, turn.pick,
           list_append(any_value(taken), coalesce(min(overall_rank), 0)),
           list_append(any_value(filled), arg_min(seat || position, overall_rank))
    FROM (
        SELECT market_id, scrape_date, turns.pick, seat, taken, filled, wanted,
               len(list_filter(filled, lambda place: place = seat || wanted)) < room AS has_room
        FROM draft JOIN turns ON turns.pick = draft.pick + 1,
             (VALUES ('QB', 1), ('RB', 2), ('WR', 3), ('TE', 1)) AS squad(wanted, room)
    ) AS turn
    LEFT JOIN offers
        ON offers.market_id = turn.market_id AND offers.scrape_date = turn.scrape_date
        AND position = if(has_room, wanted, NULL) AND NOT list_contains(taken, overall_rank)
    GROUP BY ALL
), points AS (
    SELECT full_player_name AS clean_name, max(fp) AS fp
    FROM season_results GROUP BY ALL HAVING count(*) = 1
)
SELECT market_id, scrape_date, pick, seat, player, position, fp,
       coalesce(sum(fp::DECIMAL(18, 1)) OVER (PARTITION BY market_id, scrape_date, seat), 0)::DOUBLE
           AS squad_fp
FROM (SELECT *, taken[-1] AS overall_rank FROM draft)
JOIN turns USING (pick)
JOIN offers USING (market_id, scrape_date, overall_rank)
LEFT JOIN points USING (clean_name)
