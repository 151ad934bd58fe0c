SELECT seq, strftime(bkk_clock, '%Y-%m-%d') AS bkk_date, strftime(utc_clock, '%Y-%m-%d') AS utc_date,
       strftime(bkk_clock, '%Y-%m-%d') <> strftime(utc_clock, '%Y-%m-%d') AS differs
FROM valid_first
