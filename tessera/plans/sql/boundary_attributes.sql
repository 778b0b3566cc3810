SELECT feature_id, name_en AS country, region_wb AS region, pop_est, gdp_md_est, CAST(iso_n3 AS INTEGER) AS iso_n3, wb_a3
FROM boundaries
