"""Sources and sinks: raw readers, code-list pages, storage, export."""
