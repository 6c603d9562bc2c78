"""Jobs that build and maintain stored tables from the retained topic."""
