"""The report log (offsets, tail, consumer lag) and Structured Streaming jobs."""
