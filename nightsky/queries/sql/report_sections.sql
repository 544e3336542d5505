SELECT nightid,
    coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (section = 'brightest'), '(not applicable)')
        AS brightest,
    coalesce(
        string_agg(line, chr(10) ORDER BY position) FILTER (section = 'best_observed'), '(not applicable)'
    ) AS best_observed,
    coalesce(
        'Possible outbursts:' || string_agg(indented, '' ORDER BY position) FILTER (section = 'outbursts'),
        'No suspected outbursts.'
    ) AS outbursts,
    coalesce(
        chr(10) || 'Possible ephemeris updates:' || string_agg(indented,
            '' ORDER BY position) FILTER (section = 'updates'),
        ''
    ) AS updates
FROM nights LEFT JOIN (SELECT *, chr(10) || '  ' || line AS indented FROM {{target_links}}) USING (nightid)
GROUP BY nightid
