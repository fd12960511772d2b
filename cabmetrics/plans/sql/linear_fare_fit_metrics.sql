-- with: linear_fit
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       sqrt(avg((fare_amount - prediction) * (fare_amount - prediction))) AS rmse,
       1 - avg((fare_amount - prediction) * (fare_amount - prediction)) / var_pop(fare_amount) AS r2,
       avg(abs(fare_amount - prediction)) AS mae
FROM linear_scored
