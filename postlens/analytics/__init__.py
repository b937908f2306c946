"""Reports, estimates and models over collected post records."""
