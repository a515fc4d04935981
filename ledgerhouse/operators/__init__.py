"""Generic DataFrame → DataFrame operators (no bank column names)."""
