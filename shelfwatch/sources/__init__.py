"""Sources and sinks: raw listing files, listing pages, the category tree, stored tables."""
