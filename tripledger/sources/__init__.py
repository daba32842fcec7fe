"""Data sources and sinks: table exports, trip files, the event log and the store."""
