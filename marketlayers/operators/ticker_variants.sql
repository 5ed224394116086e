-- Ticker texts that differ only in case or surrounding white space.
WITH texts AS (
    SELECT ticker AS variant, count(*) AS rows FROM (
        SELECT ticker FROM quote_payloads UNION ALL SELECT ticker FROM vendor_bars
        UNION ALL SELECT ticker FROM stored_bars UNION ALL SELECT ticker FROM fetch_requests
    ) GROUP BY ticker
), canon AS (
    SELECT upper(regexp_replace(variant, '^\s+|\s+$', '', 'g')) AS canonical, variant, rows
    FROM texts
)
SELECT canonical, variant, rows FROM canon
WHERE canonical IN (SELECT canonical FROM canon GROUP BY canonical HAVING count(*) >= 2)
