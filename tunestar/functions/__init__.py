"""Column expressions shared by the operators (types, times, keys, text)."""
