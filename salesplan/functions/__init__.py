"""Column expressions shared by the jobs: money, shares, growth and calendar rules."""
