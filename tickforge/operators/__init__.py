"""DataFrame -> DataFrame building blocks: cleaning, roll-ups, indicators, scaling, windows, calendars and requests."""
