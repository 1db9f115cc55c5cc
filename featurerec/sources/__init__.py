"""Reading, generating and writing data."""
