SELECT msgid, expid, csv_line, reason FROM {{pointing_messages}} WHERE reason IS NOT NULL
