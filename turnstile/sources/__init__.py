"""Typed scans of the platform's tables, their declared schemas and rules, and restartable sinks."""
