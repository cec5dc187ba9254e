-- The yellow batch in the published table's declared names, order and types.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
  CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
  CAST(RatecodeID AS INTEGER) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
  CAST(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
  tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
FROM yellow_trips
