"""Column expressions shared by the operators: tenant clocks, calendar arithmetic, text."""
