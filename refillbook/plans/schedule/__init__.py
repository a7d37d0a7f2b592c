"""Jobs that flatten claims into the visit schedule and detect its new rows."""
