"""Column expressions. All run in the JVM, ignore the session time zone and never fail on bad data."""
