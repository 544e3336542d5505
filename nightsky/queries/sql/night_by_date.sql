FROM {{catalog_import}} WHERE night_date = DATE '2019-11-05'
