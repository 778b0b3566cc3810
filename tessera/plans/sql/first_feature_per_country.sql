SELECT name_en, feature_id, region_wb, pop_est, iso_n3, features FROM (
    SELECT *, row_number() OVER (PARTITION BY name_en ORDER BY feature_id) AS rn,
        count(*) OVER (PARTITION BY name_en) AS features
    FROM boundaries
) WHERE rn = 1
