"""Column expressions shared by the jobs: keys, vector math, JSON values, row content."""
