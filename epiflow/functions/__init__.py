"""Column expressions shared by batch and streaming jobs."""

from epiflow.functions.calendar import (day_name, hour_of_day, month_label,
                                        short_weekday, time_of_day, year_month)
from epiflow.functions.severity import severity_score
from epiflow.functions.timestamps import parse_event_time

__all__ = ["parse_event_time", "severity_score", "year_month", "month_label",
           "short_weekday", "day_name", "hour_of_day", "time_of_day"]
