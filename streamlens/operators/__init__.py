"""DataFrame-to-DataFrame operators: parsing, windows, rankings, monitors, sessions, reports."""
