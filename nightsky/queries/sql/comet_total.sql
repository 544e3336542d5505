SELECT nightid, night_date, n_total FROM {{magnitude_coverage}}
