SELECT objid, desg, matched_by IS NOT NULL AS is_comet, matched_by
FROM (
    SELECT *, CASE
        WHEN desg GLOB '[ACP]*' THEN 'prefix'
        WHEN desg GLOB '*[0-9]P' THEN 'suffix'
        WHEN desg IN ('2060', '4015', '7968', '60558', '118401', '300163', '323137', '457175') THEN 'listed'
    END AS matched_by
    FROM objects
)
