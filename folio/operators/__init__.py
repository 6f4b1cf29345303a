"""Table-level operators: functions from DataFrames to lazy DataFrames."""
