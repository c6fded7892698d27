"""Generic event-time operators: windows, sessions, joins, diagnostics, unions."""
