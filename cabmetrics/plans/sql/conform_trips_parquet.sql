SELECT trip_id, vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, rate_code_id,
       store_and_fwd_flag, pickup_zone_id, dropoff_zone_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
FROM conformed
