"""Models trained on historical data. Each model consists of a few small tables and scores via a column expression."""
