"""Table schemas, batch and stream readers, the bar store, report and database sinks."""
