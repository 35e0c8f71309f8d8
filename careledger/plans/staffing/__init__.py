"""Team, workload and career reports built from the monthly rosters."""
