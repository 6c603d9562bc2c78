"""Jobs that compute, explain and evaluate the confidence score."""
