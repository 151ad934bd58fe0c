SELECT seq, ts, bkk_clock AS local_time FROM valid_first
