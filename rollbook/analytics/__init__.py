"""Reports on attendance by course, student and enrollment."""
