-- with: linear_fit
SELECT trip_id, fare_amount, prediction FROM linear_scored
