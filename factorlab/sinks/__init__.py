"""Writers that round-trip exactly: history tables, factor tables, dense text export."""
