-- The days of the trading year.
SELECT DATE '2016-01-01' + day_no::INTEGER AS date_key,
    year(date_key)::INTEGER AS year,
    quarter(date_key)::INTEGER AS quarter,
    month(date_key)::INTEGER AS month,
    weekofyear(date_key)::INTEGER AS week,
    dayofweek(date_key)::INTEGER AS day_of_week
FROM range(366) AS days (day_no)
