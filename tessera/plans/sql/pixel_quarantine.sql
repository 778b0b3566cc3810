SELECT pixel_id, lat, pop, reasons FROM (
    SELECT *, list_filter([
        CASE WHEN pop IS NULL THEN 'null_pop' END,
        CASE WHEN pop < 0 THEN 'nodata_pop' END,
        CASE WHEN lat > 85.05112878 OR lat < -85.05112878 THEN 'beyond_grid' END
    ], lambda r: r IS NOT NULL) AS reasons
    FROM pop_pixels
) WHERE len(reasons) > 0
