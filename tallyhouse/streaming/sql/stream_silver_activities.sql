SELECT * FROM ${silver_activities}
