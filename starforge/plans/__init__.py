"""The warehouse's data work: calendars, registrations, dimensions and star
schema, current state and history, fleet and sales reports."""
