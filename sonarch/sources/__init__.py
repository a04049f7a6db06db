"""Sources and sinks: declared-schema readers, JSON documents, CSV and text, versioned tables."""
