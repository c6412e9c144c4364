, days AS (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2018-02-28', INTERVAL 1 DAY))::DATE AS d)
SELECT strftime(d, '%Y%m%d')::INTEGER AS DateKey, d AS FullDate, year(d)::SMALLINT AS Year_Num, quarter(d)::TINYINT AS Quarter_Num, 'Q' || quarter(d) AS QuarterName,
       month(d)::TINYINT AS Month_Num, monthname(d) AS MonthName_Val, strftime(d, '%Y-%m') AS YearMonth, day(d)::TINYINT AS Day_Num,
       (isodow(d) - 1)::TINYINT AS Weekday_Num, dayname(d) AS WeekdayName, (isodow(d) > 5)::TINYINT AS IsWeekend
FROM days
