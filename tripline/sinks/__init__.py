"""Writers of job outputs."""
