-- insights rows whose start day lies in March 2025
SELECT row_id, date_start FROM ad_insights
WHERE try_strptime(date_start, '%Y-%m-%d') BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
