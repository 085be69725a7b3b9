SELECT * EXCLUDE (pop_measure_type_id) FROM (${described_readings})
