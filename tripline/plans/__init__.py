"""Jobs: the operators assembled over the tables of one folder."""
