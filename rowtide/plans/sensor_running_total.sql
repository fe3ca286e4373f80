-- Each reading with its sensor's total of vc over readings at or before its time.
SELECT sensor_id, ts, vc,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY ts
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM sensor_readings
