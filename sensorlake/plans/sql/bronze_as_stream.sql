SELECT sensor_id, temperature, humidity, event_time, ingest_time, day FROM bronze_readings
