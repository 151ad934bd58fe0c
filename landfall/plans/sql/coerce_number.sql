SELECT seq, amount, amount_value FROM derived
