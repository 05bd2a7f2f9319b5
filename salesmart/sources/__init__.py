"""Sources: raw feed tables, CSV folders, named SQL queries, REST responses."""
