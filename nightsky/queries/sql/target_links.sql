SELECT nightid, section, objid, position::INT AS position,
    format('<https://sky.example/browse?target={}|{}> ({})', replace(url_encode(name), '%2F', '/'), name, value) AS line
FROM (
    SELECT *, coalesce(desg, objid::VARCHAR) AS name
    FROM (
        SELECT nightid, objid, desg, position, 'brightest' AS section, printf('%.1f', mean_vmag) AS value
        FROM {{brightest_comets}}
        UNION ALL
        SELECT nightid, objid, desg, position, 'best_observed', n_detections::VARCHAR FROM {{best_observed_comets}}
        UNION ALL
        SELECT nightid, objid, desg, row_number() OVER (PARTITION BY nightid ORDER BY objid), 'outbursts',
            printf('%.1f', max_ostat)
        FROM {{outburst_candidates}}
        UNION ALL
        SELECT nightid, objid, desg, position, 'updates', printf('%.1f', max_rate) FROM {{ephemeris_updates}}
    )
)
