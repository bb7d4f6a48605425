-- The observation id for the columns `rundate` and `option_id`.
strftime(rundate, '%Y%m%d') || printf('%04d', option_id)
