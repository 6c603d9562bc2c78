"""Job market analytics over the post archive: topics, openings, advertisers and locations."""
