-- All gold rows by ticker (code point order), then date.
SELECT * FROM gold ORDER BY ticker, dt
