-- Vendor rows some fetch request asks for: same ticker, start_date <= date < end_date.
SELECT v.*
FROM vendor_bars v
WHERE EXISTS (
    SELECT 1 FROM fetch_requests r
    WHERE r.ticker = v.ticker
      AND r.start_date <= CAST(v.Date AS DATE)
      AND CAST(v.Date AS DATE) < r.end_date
)
