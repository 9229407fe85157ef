SELECT id, datetime, date_trunc('second', try_strptime(datetime,
       ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d %H:%M:%S.%g', '%Y/%m/%d %H:%M:%S'])) AS parsed
FROM halfhourly_meteo
