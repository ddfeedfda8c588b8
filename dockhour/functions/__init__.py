"""Column expressions: timestamps, calendars, holidays, weather flags and lenient parsing."""
