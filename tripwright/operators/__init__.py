"""DataFrame -> DataFrame operators over converted, clean and enriched trips."""
