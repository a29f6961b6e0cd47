"""DataFrame -> DataFrame operators of the two reports."""
