"""DataFrame -> DataFrame operators: lineage, conform, perspectives, ordered windows, marts, checks."""
