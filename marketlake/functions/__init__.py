"""Column expressions shared by the cleaning, warehouse and analysis jobs."""
