"""Jobs: the operators wired into the tables and reports a data team runs."""
