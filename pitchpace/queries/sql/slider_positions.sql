SELECT unnest([60, 65, 70, 75, 80, 85, 90, 95])::INTEGER AS threshold_percent
