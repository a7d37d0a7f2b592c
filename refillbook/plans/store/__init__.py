"""Jobs that load, read, export and maintain the keyed store of return visit bookings."""
