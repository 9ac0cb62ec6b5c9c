"""Generic DataFrame transformations, independent of any specific source table."""
