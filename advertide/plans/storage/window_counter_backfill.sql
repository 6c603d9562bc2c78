SELECT counter, start, "end", keyword, count FROM counters
