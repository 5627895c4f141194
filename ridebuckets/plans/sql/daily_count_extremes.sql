-- Per pickup day in [:start_date, :end_date] and passenger count (NULL is a
-- count of its own): trips, highest and lowest amount, over the view :view.
SELECT to_date(tpep_pickup_datetime) AS date,
       passenger_count,
       count(*) AS trips,
       max(total_amount) AS max_amount,
       min(total_amount) AS min_amount
FROM IDENTIFIER(:view)
WHERE to_date(tpep_pickup_datetime) BETWEEN :start_date AND :end_date
GROUP BY to_date(tpep_pickup_datetime), passenger_count
