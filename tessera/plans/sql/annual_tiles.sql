-- uses: current_tiles annual_cte
SELECT * FROM annual
