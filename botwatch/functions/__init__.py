"""Column expressions shared by the operators: time, JSON decoding and ids."""
