"""Structured Streaming jobs over the five source tables read as file
streams: the feature table and its reports kept current, running region
counts, daily status counts and cancellation counts."""
