"""Jobs: each reads a lake folder's landed tables and composes operators into one plan."""
