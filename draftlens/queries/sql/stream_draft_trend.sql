-- uses: draft_trend
SELECT * FROM draft_trend
