SELECT date, count(*) AS activity_count, count(DISTINCT nullif(username, '')) AS unique_users,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS busy_rank
FROM ${silver_activities}
WHERE date BETWEEN DATE '2024-01-01' AND DATE '2039-12-31'
GROUP BY date
