"""DataFrame -> DataFrame operators: cleaning, integration, quality, models."""
