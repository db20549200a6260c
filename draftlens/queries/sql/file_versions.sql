SELECT *,
       row_number() OVER (same_name ORDER BY arrived_at, file_id) = 1 AS is_first,
       row_number() OVER (same_name ORDER BY arrived_at DESC, file_id DESC) = 1 AS is_latest
FROM snapshot_files
WHERE ends_with(file_name, '.csv')
WINDOW same_name AS (PARTITION BY market_id, file_name)
