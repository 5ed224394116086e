-- Gold rows of the requested tickers from 2024-01-01 to 2024-09-30, on full history.
SELECT * FROM gold
WHERE ticker IN (SELECT ticker FROM fetch_requests)
  AND dt BETWEEN DATE '2024-01-01' AND DATE '2024-09-30'
