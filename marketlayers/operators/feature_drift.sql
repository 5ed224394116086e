-- Largest difference between the distributions of a month's values and of all earlier ones.
WITH long AS (
    SELECT date_trunc('month', dt)::DATE AS month, unnest([
        {'feature': 'ret_1d', 'value': round(ret_1d::DECIMAL(30, 18), 6)::DOUBLE},
        {'feature': 'ret_5d', 'value': round(ret_5d::DECIMAL(30, 18), 6)::DOUBLE},
        {'feature': 'ret_20d', 'value': round(ret_20d::DECIMAL(30, 18), 6)::DOUBLE},
        {'feature': 'vol_20d', 'value': vol_20d::DOUBLE}, {'feature': 'ma_50', 'value': ma_50::DOUBLE},
        {'feature': 'ma_200', 'value': ma_200::DOUBLE}, {'feature': 'vwap_10', 'value': vwap_10::DOUBLE},
        {'feature': 'vol_zscore', 'value': vol_zscore::DOUBLE}, {'feature': 'rsi_14', 'value': rsi_14::DOUBLE}
    ], recursive := true) FROM gold),
months AS (
    SELECT feature, month, count(value) AS n, count(*) - count(value) AS nulls,
           coalesce(sum(count(value)) OVER (PARTITION BY feature ORDER BY month
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS ref_n
    FROM long GROUP BY feature, month),
counted AS (SELECT feature, month, value, count(*) AS k FROM long WHERE value IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT m.feature, m.month, m.n, m.ref_n, v.value, coalesce(c.k, 0) AS own
    FROM months m JOIN (SELECT DISTINCT feature, value FROM counted) v ON v.feature = m.feature
    LEFT JOIN counted c ON c.feature = m.feature AND c.month = m.month AND c.value = v.value),
split AS (
    SELECT *, coalesce(sum(own) OVER (PARTITION BY feature, value ORDER BY month
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier FROM grid),
shares AS (
    SELECT feature, month, sum(own) OVER upto / n AS own, sum(earlier) OVER upto / ref_n AS earlier
    FROM split WHERE n > 0 AND ref_n > 0 WINDOW upto AS (PARTITION BY feature, month ORDER BY value)),
most AS (SELECT feature, month, max(abs(own - earlier)) AS distance FROM shares GROUP BY feature, month)
SELECT feature, month, n, nulls, ref_n, distance FROM months LEFT JOIN most USING (feature, month)
