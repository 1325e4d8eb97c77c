"""Generic DataFrame operators. Column names are parameters, so none is specific to football."""
