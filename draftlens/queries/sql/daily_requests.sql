-- A daily board is the answer to a request for one day and twelve teams.
SELECT row_number() OVER (ORDER BY market_id, draft_date) AS request_id, market_id,
       draft_date AS start_date, draft_date AS end_date, 12 AS num_teams
FROM draft_picks
GROUP BY market_id, draft_date
