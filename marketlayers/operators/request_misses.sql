-- Requests selecting no vendor row.
SELECT request_id, ticker, start_date, end_date,
       CASE WHEN start_date >= end_date THEN 'empty_range' ELSE 'no_data' END AS reason
FROM fetch_requests r
WHERE NOT EXISTS (
    SELECT 1 FROM vendor_bars v
    WHERE v.ticker = r.ticker
      AND r.start_date <= CAST(v.Date AS DATE) AND CAST(v.Date AS DATE) < r.end_date
)
