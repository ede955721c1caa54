"""Named jobs: each reads the service tables from a folder and returns a DataFrame."""
