-- uses: current_tiles annual_cte annual_center_points_cte pip_cte located_cte summary_agg_cte
SELECT * FROM built_summary
