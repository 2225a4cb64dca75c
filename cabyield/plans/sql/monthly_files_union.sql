SELECT * EXCLUDE (source_month, feed), source_month FROM all_files WHERE feed != 'trip_reissues'
