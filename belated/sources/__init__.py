"""Reading and writing the raw events, the two stores and the published reports."""
