"""Column expressions shared by the operators: rates, ball flags, points, venues."""
