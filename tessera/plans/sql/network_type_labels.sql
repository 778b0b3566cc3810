SELECT d_type, label,
    CASE label WHEN 'Fixed Internet' THEN 'fixed' WHEN 'Mobile Internet' THEN 'mobile' END AS code_back
FROM (
    SELECT d_type, CASE d_type WHEN 'fixed' THEN 'Fixed Internet' WHEN 'mobile' THEN 'Mobile Internet' ELSE d_type END AS label
    FROM (SELECT DISTINCT d_type FROM speed_summary)
)
