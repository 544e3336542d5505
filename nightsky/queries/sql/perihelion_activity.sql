SELECT objid, band, floor(tmtp / 30)::BIGINT AS tmtp_bin, count(*) AS n_points, avg(rh) AS mean_rh,
    median(h) AS median_h,
    min(h) AS min_h
FROM {{good_measurements}} JOIN {{comet_classify}} USING (objid)
WHERE is_comet AND tmtp IS NOT NULL AND h IS NOT NULL
GROUP BY ALL
