"""Generic DataFrame-to-DataFrame relational operators, independent of any specific table."""
