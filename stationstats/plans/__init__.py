"""Jobs: each reads a folder of raw tables, runs an operator chain and returns the result."""
