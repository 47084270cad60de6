"""Schema definitions, readers, stored tables and exports."""
