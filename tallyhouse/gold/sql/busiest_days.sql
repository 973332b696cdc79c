SELECT day_of_month, count(*) AS activity_count FROM ${silver_activities} JOIN ${calendar_dim} USING (date) GROUP BY ALL
