"""Reusable DataFrame operators, free of any one data set's names."""
