"""Sources and sinks: event-log listings and lines, Parquet tables and JSON reports."""
