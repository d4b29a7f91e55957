-- Problems in the levy band table.
SELECT band_low, band_high, levy_pct,
       CASE WHEN band_low IS NULL OR band_high IS NULL THEN 'missing_bound' ELSE 'inverted' END AS problem
FROM levy_band
WHERE band_low IS NULL OR band_high IS NULL OR band_low > band_high
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DECIMAL(9, 4)), 'empty'
WHERE NOT EXISTS (SELECT 1 FROM levy_band)
