-- Vendor rows failing the bar contract.
SELECT seq, ticker, dt, failed FROM coerced WHERE len(failed) > 0
