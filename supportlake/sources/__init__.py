"""Sources: landed CSV lines, knowledge-base files and their manifest."""
