SELECT start, "end", keyword, count FROM counters WHERE counter = 'keyword'
