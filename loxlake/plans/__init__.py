"""Jobs and reports: compositions of operators over a set of feeds."""
