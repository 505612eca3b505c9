-- uses: payments
SELECT
    CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(day AS DATE) AS calendar_date,
    CAST(year(day) AS INTEGER) AS calendar_year,
    CAST(quarter(day) AS INTEGER) AS calendar_quarter,
    CAST(month(day) AS INTEGER) AS calendar_month,
    CAST(day(day) AS INTEGER) AS day_of_month,
    CAST(isoyear(day) AS INTEGER) AS iso_year,
    CAST(week(day) AS INTEGER) AS iso_week,
    CAST(isodow(day) AS INTEGER) AS iso_weekday,
    isodow(day) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS day
    FROM payments
)
