"""Planning: date ranges, window grids, resume and pending work, call budgets."""
