"""Capacity planning: project and task selection, and the runs that publish the plan."""
