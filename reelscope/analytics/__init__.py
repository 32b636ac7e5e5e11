"""Reports, dashboard datasets and other analyses, implemented as DataFrame transformations."""
