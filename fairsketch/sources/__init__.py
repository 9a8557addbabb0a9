"""Sources and sinks: tables, text files, streams, versioned state and reports."""
