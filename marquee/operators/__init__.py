"""Generic DataFrame operators; none of them knows the catalog schema."""
