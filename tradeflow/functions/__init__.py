"""Column-level building blocks: amounts, times, messages and results."""
