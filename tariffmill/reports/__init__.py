"""Reports over stored facts and delivered records."""
