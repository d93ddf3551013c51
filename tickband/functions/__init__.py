"""Column expressions shared by the operators: parsing, times and formatting."""
