FROM daily_total_counter
