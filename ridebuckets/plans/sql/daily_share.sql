-- Per pickup day in [:start_date, :end_date], the percentage of trips with
-- unknown, 0, 1, 2, 3 and 4+ passengers, over the trips view named :view.
WITH day_counts AS (
  SELECT to_date(tpep_pickup_datetime) AS date,
         count_if(passenger_count IS NULL) AS n_null,
         count_if(passenger_count = 0) AS n_zero,
         count_if(passenger_count = 1) AS n_1p,
         count_if(passenger_count = 2) AS n_2p,
         count_if(passenger_count = 3) AS n_3p,
         count_if(passenger_count > 3) AS n_4p_plus
  FROM IDENTIFIER(:view)
  WHERE to_date(tpep_pickup_datetime) BETWEEN :start_date AND :end_date
  GROUP BY to_date(tpep_pickup_datetime)
),
day_totals AS (
  SELECT *, n_null + n_zero + n_1p + n_2p + n_3p + n_4p_plus AS n_all
  FROM day_counts
)
SELECT date,
       round(try_divide(n_null, n_all) * 100, 2) AS percentage_null,
       round(try_divide(n_zero, n_all) * 100, 2) AS percentage_zero,
       round(try_divide(n_1p, n_all) * 100, 2) AS percentage_1p,
       round(try_divide(n_2p, n_all) * 100, 2) AS percentage_2p,
       round(try_divide(n_3p, n_all) * 100, 2) AS percentage_3p,
       round(try_divide(n_4p_plus, n_all) * 100, 2) AS percentage_4p_plus
FROM day_totals
