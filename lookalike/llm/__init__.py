"""Text corpus preprocessing for language model training.

Each module provides a DataFrame operator and a job that applies it to the tables in a data directory.
"""
