"""Column expressions shared by the operators: lenient parsing and date arithmetic."""
