"""Stage sources: listing staged files, validating CSV lines and loading whole files."""
