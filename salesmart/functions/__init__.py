"""Column expressions shared by the jobs: text, number and date rules."""
