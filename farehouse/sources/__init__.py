"""Source definitions and readers that parse the transit operators' files and messages into rows."""
