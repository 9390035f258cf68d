"""End-to-end jobs that define the table build order and when results are published."""
