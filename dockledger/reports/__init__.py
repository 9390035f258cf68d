"""Reporting layer: views, KPIs, and measures grouped by arbitrary attributes."""
