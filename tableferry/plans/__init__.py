"""Multi-step jobs that read and modify tables and report the results."""
