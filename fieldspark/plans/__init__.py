"""Domain jobs of the service analytics platform, built from the generic operators."""
