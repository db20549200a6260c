-- The first roster row of each player id.
SELECT player_id, full_player_name, position
FROM roster
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY roster_seq) = 1
