-- The attributes of the date dimension for the column full_date of a table named days.
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date,
       (dayofweek(full_date) + 1)::SMALLINT AS day_of_week, dayname(full_date) AS day_name,
       day(full_date)::SMALLINT AS day_of_month, dayofyear(full_date)::SMALLINT AS day_of_year,
       (strftime(full_date, '%U')::INTEGER + (dayofweek(date_trunc('year', full_date)) > 0)::INTEGER)::SMALLINT
           AS week_of_year,
       month(full_date)::SMALLINT AS month_number, monthname(full_date) AS month_name,
       quarter(full_date)::SMALLINT AS quarter_number, 'Q' || quarter(full_date) AS quarter_name,
       year(full_date)::SMALLINT AS year_number,
       isodow(full_date) > 5 AS is_weekend, isodow(full_date) <= 5 AS is_weekday, staged_rows
FROM days
