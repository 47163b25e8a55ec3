"""Models fitted to attendance data: forecasts, risk scores, clusters and adjusted rates."""
