WITH points AS (FROM detections)
SELECT foundid, ecl_lon, ecl_lat, gal_lon, gal_lat FROM {{points_in_frames}}
