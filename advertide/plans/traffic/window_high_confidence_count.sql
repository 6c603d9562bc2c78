SELECT start, "end", count FROM counters WHERE counter = 'high'
