"""Reports and jobs as functions of a table set (``Tables``) and their parameters."""
