"""Jobs that read a data folder and return a result DataFrame."""
