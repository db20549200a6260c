-- uses: all_passing
SELECT * FROM all_passing WHERE season = 2020
