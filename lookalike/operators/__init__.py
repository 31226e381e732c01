"""Generic DataFrame operators and ML stages. They take DataFrames and column names, and contain no business logic."""
