"""Column expressions: clocks, calendars, the sun's position and labels."""
