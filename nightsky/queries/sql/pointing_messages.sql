WITH split AS (
    SELECT DISTINCT *, [trim(field, ' ') FOR field IN string_split(csv_line, ',')] AS fields FROM pointing_feed
), numbers AS (
    SELECT *, [
        if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(field AS DOUBLE)),
            try_cast(field AS DOUBLE), NULL)
        FOR field IN fields
    ] AS number
    FROM split
)
SELECT msgid, received_at, expid, csv_line, number[1] AS obsjd, number[2] AS ra_deg, number[3] AS dec_deg,
    number[4] AS half_deg, lower(fields[5]) AS band, number[6] AS zeropoint,
    if(regexp_full_match(fields[7], '[+-]?\d+'), try_cast(fields[7] AS INT), NULL) AS side_px,
    CASE
        WHEN expid IS NULL THEN 'no_id'
        WHEN len(fields) IS DISTINCT FROM 7 THEN 'malformed'
        WHEN list_count(number[1:4]) < 4 OR band = '' OR (fields[6] != '' AND zeropoint IS NULL) OR side_px IS NULL
            THEN 'bad_value'
        WHEN obsjd <= 2400000 OR obsjd >= 2500000 OR ra_deg < 0 OR ra_deg >= 360 OR abs(dec_deg) > 90
            OR half_deg <= 0 OR half_deg > 10 OR side_px <= 0 THEN 'out_of_range'
    END AS reason
FROM numbers
