"""Data sources and sinks: tables, archives, exports, CSV history, databases and feeds."""
