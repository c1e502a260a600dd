"""Scans and sinks: stored tables, raw price files, JSON landings, run log, HTTP and JDBC."""
