"""Column expressions shared by the operators: tokens, record text and time."""
