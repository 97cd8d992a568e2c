"""Column expressions shared by the jobs: log-time parsing, window labels, the
visitor bitmap slot and ranking reports."""

from shoplens.functions.hashing import visitor_slot
from shoplens.functions.reports import ranking_report
from shoplens.functions.time import log_time, window_label

__all__ = ["log_time", "window_label", "visitor_slot", "ranking_report"]
