SELECT * EXCLUDE (RATE_TO_USD), AMOUNT_USD > 500000.00 AS HIGH_VALUE FROM gold_fx
