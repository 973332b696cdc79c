SELECT date,
       CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
       dayname(date) AS day_name,
       strftime(date, '%a') AS day_short_name,
       isodow(date) >= 6 AS is_weekend,
       CAST(ceil(day(date) / 7) AS INTEGER) AS week_of_month,
       CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(month(date) AS INTEGER) AS month,
       monthname(date) AS month_name,
       strftime(date, '%b') AS month_short_name,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(year(date) AS INTEGER) AS year,
       strftime(date, '%Y-%m') AS year_month,
       year(date) || '-Q' || quarter(date) AS year_quarter,
       CASE WHEN day(date) <= 10 THEN 'First' WHEN day(date) <= 20 THEN 'Second' ELSE 'Third' END AS month_third,
       day(last_day(make_date(year(date), 2, 1))) = 29 AS is_leap_year,
       CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(date_trunc('month', date) AS DATE) AS first_day_of_month,
       last_day(date) AS last_day_of_month,
       CAST(day(last_day(date)) AS INTEGER) AS days_in_month,
       day(date) = 1 AS is_first_day_of_month,
       date = last_day(date) AS is_last_day_of_month
FROM (SELECT CAST(day AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2040-01-01', INTERVAL 1 DAY) days(day))
