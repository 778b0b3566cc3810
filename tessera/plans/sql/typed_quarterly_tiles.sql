-- uses: current_tiles
SELECT quadkey, avg_d_kbps, avg_u_kbps, avg_lat_ms, tests, devices, year, quarter, d_type FROM typed
