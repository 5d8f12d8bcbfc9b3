"""Bronze layer: every delivered message, parsed but not validated."""
