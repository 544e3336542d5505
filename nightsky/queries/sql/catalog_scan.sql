SELECT table_name, name AS column_name, n_rows, n_rows - value AS n_null
FROM (
    FROM (UNPIVOT (SELECT 'objects' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM objects)
        ON * EXCLUDE (table_name, n_rows))
    UNION ALL
    FROM (UNPIVOT (SELECT 'nights' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM nights)
        ON * EXCLUDE (table_name, n_rows))
    UNION ALL
    FROM (UNPIVOT (SELECT 'detections' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM detections)
        ON * EXCLUDE (table_name, n_rows))
    UNION ALL
    FROM (UNPIVOT (SELECT 'photometry' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM photometry)
        ON * EXCLUDE (table_name, n_rows))
)
