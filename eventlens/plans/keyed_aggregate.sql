-- Per sensor: count, sum, max and min of temperatures.
SELECT sensor_id, count(temperature) AS readings, sum(temperature) AS temp_sum, max(temperature) AS temp_max,
       min(temperature) AS temp_min
FROM sensor_readings GROUP BY sensor_id
