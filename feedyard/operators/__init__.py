"""DataFrame-to-DataFrame operators: file selection, parsing, routing, de-duplication, dimensions."""
