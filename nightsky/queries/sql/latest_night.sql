FROM {{catalog_import}} WHERE night_date = (SELECT max(night_date) FROM nights)
