WITH parts AS (
    SELECT nightid, nights.night_date,
        if(nights.exposures = 0, text, 'Sky Survey daily summary for ' || nights.night_date) AS fallback,
        '<https://sky.example/browse|Sky Survey> Daily Summary' AS title,
        text,
        if(nights.exposures = 0, NULL, concat_ws(chr(10), n_22_23, n_20_22, n_18_20, n_le_18)) AS covered,
        if(nights.exposures = 0, NULL, brightest) AS brightest,
        if(nights.exposures = 0, NULL, best_observed) AS best_observed
    FROM nights
    JOIN {{summary_text}} USING (nightid)
    JOIN {{magnitude_coverage}} USING (nightid)
    JOIN {{report_sections}} USING (nightid)
)
SELECT *, json_object('attachments', [
    CASE WHEN covered IS NULL THEN json_object('fallback', fallback, 'title', title, 'text', text)
    ELSE json_object('fallback', fallback, 'title', title, 'text', text, 'fields', [
        {'title': 'V (mag)', 'value': concat_ws(chr(10), '22<V≤23', '20<V≤22', '18<V≤20', '≤18'), 'short': true},
        {'title': 'Comets covered', 'value': covered, 'short': true},
        {'title': 'Brightest comets:', 'value': brightest, 'short': false},
        {'title': 'Best-observed comets:', 'value': best_observed, 'short': false}
    ]) END
])::VARCHAR AS payload
FROM parts
