-- uses: file_lines
SELECT f.file_id, f.market_id, f.file_name,
       CASE WHEN v.is_latest IS NULL THEN 'ignored'
            WHEN NOT v.is_latest THEN 'superseded'
            WHEN regexp_full_match(f.content, '(\r?\n)*') THEN 'empty'
            WHEN good_rows IS NULL THEN 'bad_header'
            ELSE 'loaded' END AS status,
       coalesce(good_rows, 0) AS good_lines, coalesce(all_rows - good_rows, 0) AS bad_lines
FROM snapshot_files f
LEFT JOIN file_versions v USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) FILTER (good) AS good_rows, count(*) - 1 AS all_rows
    FROM file_lines
    WHERE is_latest
    GROUP BY file_id
) USING (file_id)
