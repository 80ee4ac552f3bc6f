"""Workforce capacity planning on Spark: from timesheets and project tasks to a published plan."""

from loadline.settings import Period, PlanSettings

__all__ = ["Period", "PlanSettings"]
