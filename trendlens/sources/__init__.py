"""Sources and sinks: tables, CSV exports, topic messages, the lake and documents."""
