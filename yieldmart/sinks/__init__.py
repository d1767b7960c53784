"""Writers for export formats, stored tables and job output directories."""
