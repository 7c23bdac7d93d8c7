"""Column expressions shared by the operators (ids, times, HTTP, JSON)."""
