"""Staffing analysis for the plan: bookings, workload and candidates for assignments."""
