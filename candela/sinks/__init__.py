"""Writers for tables, rejects and message folders."""
