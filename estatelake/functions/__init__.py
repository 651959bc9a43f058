"""Column-level rules (Column -> Column) shared by the table operators."""
