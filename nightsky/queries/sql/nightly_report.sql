FROM {{report_archive}} WHERE night_date = (SELECT max(night_date) FROM nights)
