"""Generic DataFrame operators: lookups, set difference, keys, sequences, audits, layout."""
