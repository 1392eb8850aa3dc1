"""Generic DataFrame operators: row selection, bounded broadcast, audits, profiling."""
