SELECT *, CASE WHEN year BETWEEN 1600 AND 9999
    THEN TRY(make_date(year, month, day)) + read_time(timestamp)::TIME END AS sold_at
FROM (SELECT sale_time AS timestamp, read_whole(sale_month) AS month, read_whole(sale_year) AS year,
          read_whole(sale_day) AS day, time_period, read_uuid(date_uuid) AS date_uuid
      FROM real_dates)
