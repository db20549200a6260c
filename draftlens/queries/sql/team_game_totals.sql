-- uses: all_team_totals
SELECT * EXCLUDE season FROM all_team_totals WHERE season = 2020
