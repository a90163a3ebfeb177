"""Sources and sinks: input tables, stored layers, JSON envelopes, JDBC."""
