"""Table readers, versioned table writes, and CSV formats for imports and reports."""
