"""Input readers (tables, response archive, query files) and the append-only sinks."""
