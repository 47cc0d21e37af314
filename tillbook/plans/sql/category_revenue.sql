-- uses: completed_lines
SELECT category, round(sum(value), 2) AS revenue FROM completed_lines GROUP BY ALL
