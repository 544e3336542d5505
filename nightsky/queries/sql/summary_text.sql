SELECT nightid, nights.night_date,
    CASE WHEN nights.exposures = 0 THEN format('No exposures were taken on {}.', nights.night_date::VARCHAR)
    ELSE format(
        'On the night of <https://sky.example/browse?date={0}|{0}>, out of {1} {2}, {3} {4} found.{5}{6}{7}{5}{5}',
        nights.night_date::VARCHAR, nights.exposures, if(nights.exposures = 1, 'exposure', 'exposures'),
        n_total, if(n_total = 1, 'comet was', 'comets were'), chr(10), outbursts, updates
    ) END AS text
FROM nights JOIN {{magnitude_coverage}} USING (nightid) JOIN {{report_sections}} USING (nightid)
