"""Sinks: replay-safe snapshot tables, batched JDBC merges and JSON-lines exports."""
