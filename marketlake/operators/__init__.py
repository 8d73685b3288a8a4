"""Reusable DataFrame operators: filters, keyed reductions, calendars, histograms and rankings."""
